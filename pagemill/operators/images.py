"""Cover images: choosing a fetch, storage keys, stored copies and image tags.

Articles are paired with image *metadata* only (status, final URL, whether a
body exists); image bytes are read solely by the job that stores them, after
the bytes have been reduced to one row per storage key.
"""

from __future__ import annotations

import uuid
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import run_stamp

# Public base URL under which stored copies are served.
MEDIA_BASE = "https://media.example/"


def image_key(final_url: Column, run_ts: datetime, test_mode: bool = False) -> Column:
    """``yyyyMMdd/<md5 of the fetched URL>.jpg`` (``test/...`` in test mode)."""
    folder = "test" if test_mode else run_stamp(run_ts).strftime("%Y%m%d")
    return F.concat(F.lit(folder + "/"), F.md5(final_url), F.lit(".jpg"))


def chosen_fetches(image_fetches: DataFrame) -> DataFrame:
    """One fetch per request URL: latest fetched_at, then larger status, then
    larger final_url, then one with a body.  Metadata only: image bytes are
    never part of this aggregate.

    A max over a struct is a partial aggregate, so an image URL fetched very
    often is reduced inside each task before the shuffle.
    """
    fields = [
        "fetched_at", "status", "final_url",
        F.col("body").isNotNull().alias("has_body"),
    ]
    return (
        image_fetches.groupBy("request_url")
        .agg(F.max(F.struct(*fields)).alias("f"))
        .select("request_url", "f.*")
    )


def image_bodies(keys: DataFrame, image_fetches: DataFrame) -> DataFrame:
    """(image_key, body), one row per key of ``keys`` (``img_src``, ``image_key``).

    The body is that of the chosen fetch of a request URL mapped to the key.
    Fetches are chosen and one per key is picked on metadata alone; only then
    are the bytes of those picked rows read, so images no article needs never
    move.  Exact repeated fetch rows collapse in a partial aggregate before
    the bytes are shuffled.
    """
    chosen = chosen_fetches(image_fetches)
    wanted = keys.join(chosen, keys["img_src"] == chosen["request_url"]).select(
        "image_key", "request_url", "fetched_at", "status", "final_url"
    )
    pick = (
        wanted.groupBy("image_key")
        .agg(F.min(F.struct("request_url", "fetched_at", "status", "final_url")).alias("p"))
        .select("image_key", "p.*")
    )
    match = ["request_url", "fetched_at", "status", "final_url"]
    rows = image_fetches.select(*match, "body").join(pick, match)
    # A key has one picked fetch.  Grouped by its columns too, the rows stay where the join put them.
    return rows.groupBy(*match, "image_key").agg(F.max("body").alias("body")).select("image_key", "body")


def attach_images(pages: DataFrame, fetches: DataFrame, run_ts: datetime) -> DataFrame:
    """Pair pages of copy-mode sites (``img_src``, ``image_error_status``,
    ``default_image``) with their chosen fetch.

    Adds ``fetch_status``, ``image_key``, ``usable``, ``image_src`` and
    ``broken_reason``; every page is kept whatever happens to its image.
    """
    f = fetches.select(
        F.col("request_url"), F.col("status").alias("fetch_status"),
        "final_url", "has_body",
    )
    # Pages without an image get keys of their own, which match nothing and spread over all tasks.
    key = F.coalesce(pages["img_src"], F.concat(F.lit("\0"), pages["page_id"]))
    df = pages.join(f, key == f["request_url"], "left").drop("request_url")
    err = F.col("image_error_status")
    usable = (
        F.col("fetch_status").isNotNull()
        & F.coalesce(F.col("fetch_status") < err, F.lit(True))
        & F.coalesce(F.col("has_body"), F.lit(False))
    )
    key = F.when(F.col("fetch_status").isNotNull(), image_key(F.col("final_url"), run_ts))
    reason = (
        F.when(F.col("img_src").isNull(), F.lit("no_url"))
        .when(F.col("fetch_status").isNull(), F.lit("not_fetched"))
        .when(F.coalesce(F.col("fetch_status") >= err, F.lit(False)), F.lit("error_status"))
        .when(~F.coalesce(F.col("has_body"), F.lit(False)), F.lit("no_body"))
        .otherwise(F.lit("ok"))
    )
    return (
        df.withColumn("usable", usable)
        .withColumn("image_key", key)
        .withColumn(
            "image_src",
            F.when(usable, F.concat(F.lit(MEDIA_BASE), F.col("image_key"))).otherwise(F.col("default_image")),
        )
        .withColumn("broken_reason", reason)
    )


def escape_attribute(c: Column) -> Column:
    """HTML attribute escaping of ``&``, ``"``, ``<`` and ``>``."""
    for raw, ref in (("&", "&amp;"), ('"', "&quot;"), ("<", "&lt;"), (">", "&gt;")):
        c = F.replace(c, F.lit(raw), F.lit(ref))
    return c


def render_image_tag(src: Column, keyword: Column, escape: bool = False) -> Column:
    """``<img src="SRC" alt="KEYWORD" />``.  The values go in as they are, as
    the article tables expect; ``escape=True`` escapes them as attributes."""
    if escape:
        src, keyword = escape_attribute(src), escape_attribute(keyword)
    return F.concat(F.lit('<img src="'), src, F.lit('" alt="'), keyword, F.lit('" />'))


def _store_batches(root: str):
    def store(batches):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for pdf in batches:
            stored = []
            for key, body in zip(pdf["image_key"], pdf["body"]):
                data = bytes(body) if body is not None else b""
                path = f"{base}/{key}"
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                tmp = f"{path}.{uuid.uuid4().hex}.part"
                with fs.open_output_stream(tmp) as out:
                    out.write(data)
                fs.move(tmp, path)
                with fs.open_input_stream(path) as inp:
                    stored.append(inp.read() == data)
            yield pd.DataFrame(
                {"image_key": pdf["image_key"], "bytes": pdf["body"].map(lambda b: len(b) if b is not None else 0).astype("int64"), "stored": stored}
            )

    return store


def write_images(images: DataFrame, root: str) -> DataFrame:
    """Store each (image_key, body) as a loose file ``root/<image_key>``;
    ``images`` holds one row per key (see ``image_bodies``).

    Files are written to a temporary name, another one for each attempt of a
    task, and renamed, then read back and
    compared byte for byte; a task retried after a lost executor rewrites the
    same bytes to the same key, so the job is idempotent.  ``root`` is any
    Arrow filesystem URI visible to all executors.
    """
    return images.mapInPandas(_store_batches(root), "image_key string, bytes bigint, stored boolean")
