"""Incremental update runs over captures arriving as files.

Captures are read with Structured Streaming's file source and processed with
``foreachBatch`` under ``trigger(availableNow=True)``: everything new is
processed, then the query stops.  Progress (which files were read) lives in
the query's checkpoint, so a stopped run resumes where it left off.

Repeated captures of one page_id are decided once: a batch drops page_ids
that earlier batches decided, after extraction, so no page body is shuffled.

Each micro-batch writes its results to folders named by its batch id, in
overwrite mode, and reads as history only the folders of *earlier* batches.
A batch replayed after a failure therefore replaces its own output instead
of duplicating it, and never deduplicates against itself.  There is no
watermark and no state expiry: an old capture is handled like a new one, and
a title accepted once stays accepted for the life of the output folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill import session as sess
from pagemill.plans import ingest as ing
from pagemill.plans.pages import RUN_TS, page_fields
from pagemill.sources import sinks
from pagemill.sources.tables import SCHEMAS, Tables, table_path

ACCEPTED = "accepted"
OUTCOMES = "outcomes"
SUMMARY = "summary"


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not sinks.path_exists(spark, path):
        return None
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return df.where(F.col("batch_id") < batch_id)


def _process_batch(
    batch: DataFrame, batch_id: int, t: Tables, out_dir: str, run_ts: datetime, articles_only: bool
) -> None:
    """Decide one micro-batch of captures and write its outcomes, accepted
    rows and summary; for an article run also its CMS and plain rows per
    target table and its images.

    Pages are extracted first; page_ids already decided by an earlier batch
    (copies arriving in a later file) are then dropped with an anti-join on
    the extracted rows against the page_id column of earlier outcomes, so
    page bodies never cross a shuffle and each page is decided once.
    """
    spark = batch.sparkSession
    out_acc, out_outc = f"{out_dir}/{ACCEPTED}", f"{out_dir}/{OUTCOMES}"
    prior = _earlier(spark, out_acc, batch_id)
    seen = _earlier(spark, out_outc, batch_id)
    of_batch = t.with_table(captures=batch)
    extract = ing.candidate_fields if articles_only else page_fields
    fields = extract(of_batch, run_ts).drop("body_nodes", "links")
    if seen is not None:
        fields = fields.join(seen.select("page_id"), "page_id", "left_anti")
    fields = sess.materialize(fields, "batch-fields")
    history = ing.read_history(t.known_titles)
    if prior is not None:
        history = history.unionByName(prior.select("target_table", "title")).distinct()
    outc = ing.outcomes(fields, history).select(
        "page_id", "site", "target_table", "title", "url", "category", "fetched_at", "outcome", "valid",
    )
    # Folders named batch_id=<id> are partitions: reading the root yields a batch_id column.
    outc.write.mode("overwrite").parquet(f"{out_outc}/batch_id={batch_id}")
    written = spark.read.parquet(f"{out_outc}/batch_id={batch_id}")
    accepted = written.where(F.col("outcome") == "inserted").drop("outcome", "valid")
    accepted.write.mode("overwrite").parquet(f"{out_acc}/batch_id={batch_id}")
    if articles_only:
        ids = spark.read.parquet(f"{out_acc}/batch_id={batch_id}").select("page_id")
        _write_articles(t, fields, ids, out_dir, batch_id, run_ts)
    _write_summary(spark, t, out_dir, batch_id, written)


def _write_articles(
    t: Tables, fields: DataFrame, inserted_ids: DataFrame, out_dir: str, batch_id: int, run_ts: datetime
) -> None:
    """Append one batch's article rows per target table, in the CMS and plain
    roots, under the batch's own folder, and store its usable images.

    Overwriting the batch folder makes a replayed batch replace its rows;
    images are stored under content-derived keys, so rewriting one is harmless.
    """
    from pagemill.operators.images import image_bodies, write_images

    imgs = ing.image_sources(t, fields, run_ts)
    rows = ing.with_thumbid(fields.join(inserted_ids, "page_id"), imgs)
    for layout, build in (("cms", ing.to_cms_rows), ("plain", ing.to_plain_rows)):
        build(rows, run_ts).write.mode("overwrite").partitionBy("target_table").parquet(
            f"{out_dir}/{layout}/batch_id={batch_id}"
        )
    keys = imgs.join(inserted_ids, "page_id").where(F.col("usable")).select("img_src", "image_key").distinct()
    write_images(image_bodies(keys, t.image_fetches), f"{out_dir}/images").write.mode("overwrite").parquet(
        f"{out_dir}/image_report/batch_id={batch_id}"
    )


COUNTS = ["inserted", "duplicate", "invalid"]



def _write_summary(spark: SparkSession, t: Tables, out_dir: str, batch_id: int, batch_outcomes: DataFrame) -> None:
    """Per-site totals after this batch: the totals after the previous batch
    plus this batch's counts, written to the folder of this batch id.

    Each batch costs work proportional to its own size and the number of
    sites, never to the stream so far; a replayed batch rebuilds its folder
    from the same previous totals, so nothing is counted twice.
    """
    path = f"{out_dir}/{SUMMARY}"
    counts = batch_outcomes.groupBy("site").agg(
        *[F.count_if(F.col("outcome") == c).alias(c) for c in COUNTS]
    )
    sites = t.site_profiles.select("site").distinct()
    now = sites.join(counts, "site", "left")
    before = _earlier(spark, path, batch_id)
    if before is not None:
        last = before.agg(F.max("batch_id")).first()[0]
        if last is not None:
            prev = before.where(F.col("batch_id") == last).select(
                "site", *[F.col(c).alias(f"_prev_{c}") for c in COUNTS]
            )
            now = now.join(prev, "site", "left").select(
                "site",
                *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_prev_{c}"), F.lit(0))).alias(c) for c in COUNTS],
            )
    summary = now.na.fill(0, COUNTS).withColumn("total", F.col("inserted") + F.col("duplicate") + F.col("invalid"))
    summary.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_update(
    spark: SparkSession,
    root: str,
    source: str,
    out_dir: str,
    checkpoint: str | None = None,
    run_ts: datetime = RUN_TS,
    articles_only: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Process every capture file under ``source`` not processed yet, then stop.

    ``root`` holds the parameter tables (profiles, rules, listings, stored
    titles, image fetches).  Calling again with the same ``out_dir`` and
    ``checkpoint`` resumes: only new files are read.
    """
    t = Tables(spark, root)
    reader = spark.readStream.schema(SCHEMAS["captures"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, bid: _process_batch(df, bid, t, out_dir, run_ts, articles_only)
        )
        .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def accepted_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{ACCEPTED}")


def summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-site totals after the last committed batch."""
    df = spark.read.parquet(f"{out_dir}/{SUMMARY}")
    last = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == last).drop("batch_id")


def _stream_captures(spark: SparkSession, root: str, label: str, articles_only: bool) -> str:
    out = sess.new_run_dir(spark, label)
    # A stream takes a pattern for a single file as well as for a folder, but a plain path for a folder only.
    run_update(spark, root, table_path(root, "capture[s]"), out, articles_only=articles_only)
    return out


def ingest_update_run(spark: SparkSession, root: str) -> DataFrame:
    """Captures of ``root`` read as a stream; the articles the run appends."""
    out = _stream_captures(spark, root, "update", True)
    return accepted_rows(spark, out).select(*ing.ARTICLE_COLUMNS)


def dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming title dedup over every valid page; one row per new (target_table, title)."""
    out = _stream_captures(spark, root, "dedup", False)
    return accepted_rows(spark, out).select("target_table", "title", "page_id")


def fresh_titles(articles: DataFrame, known_titles: DataFrame) -> DataFrame:
    """A stream of ``articles`` with each (target_table, title) once, and none that is stored.

    For sinks that can't be read back.  Accepted titles live in the stream's own
    state, which its checkpoint keeps and no watermark expires; the state holds
    the two key columns only.  Of titles that arrive together any one is taken.
    """
    key = ["target_table", "title"]
    return articles.join(ing.read_history(known_titles), key, "left_anti").dropDuplicates(key)


def stream_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-site inserted/duplicate/invalid counts kept up to date per micro-batch."""
    out = _stream_captures(spark, root, "summary", True)
    return summary(spark, out).select("site", "inserted", "duplicate", "invalid", "total")
