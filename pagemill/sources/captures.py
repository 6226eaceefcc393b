"""Captured responses: effective status, admission and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import url_host
from pagemill.session import materialize

# Statuses handed to parsing besides 2xx: client errors the crawl still parses
# and server errors, as the crawler was configured to admit them.
ADMITTED_ERRORS = (403, 404, 429, 500, 502, 503, 504, 505)


def effective_status(status: Column, timed_out: Column) -> Column:
    """A timeout counts as a 500."""
    return F.when(timed_out, F.lit(500)).otherwise(status)


def effective_html(html: Column, timed_out: Column) -> Column:
    """A timeout or a missing body counts as an empty body."""
    return F.when(timed_out, F.lit("")).otherwise(F.coalesce(html, F.lit("")))


def admitted(status: Column) -> Column:
    """True for 2xx and the admitted error statuses; false otherwise (null included)."""
    return F.coalesce(status.between(200, 299) | status.isin(*ADMITTED_ERRORS), F.lit(False))


def distinct_pages(captures: DataFrame, *cols: str) -> DataFrame:
    """One row per page_id.  Rows sharing a page_id are exact copies, so any one
    is kept; the partial aggregate collapses copies before the shuffle."""
    keep = list(dict.fromkeys(("page_id",) + cols))
    return captures.select(*keep).dropDuplicates(["page_id"])


def read_captures(captures: DataFrame) -> DataFrame:
    """Effective status and body size per distinct page."""
    # The size is taken in the scan, so no page body is shuffled.
    chars = F.length(effective_html(F.col("html"), F.col("timed_out"))).cast("bigint")
    sized = captures.withColumn("html_chars", chars)
    return distinct_pages(sized, "site", "url", "status", "timed_out", "fetched_at", "html_chars").select(
        "page_id",
        "site",
        "url",
        effective_status(F.col("status"), F.col("timed_out")).alias("status"),
        "fetched_at",
        "html_chars",
    )


def filter_status(captures: DataFrame) -> DataFrame:
    pages = distinct_pages(captures, "status", "timed_out")
    status = effective_status(F.col("status"), F.col("timed_out"))
    return pages.select("page_id", status.alias("status"), admitted(status).alias("admitted"))


def quarantine_captures(captures: DataFrame, site_profiles: DataFrame) -> DataFrame:
    """Every captures row with the first reason it cannot be used, or null.

    Exact repeats after the first copy are ``repeat``.  The first copy of a
    page_id is the row with the smallest row id.  Rows are numbered once, as
    their metadata is written, so every later read sees the same ids.  The
    minimum is found with an aggregate (partial per task, so a page_id copied
    very many times costs one row per task) and joined back, which AQE splits
    if one page_id is hot.
    Page bodies never move: whether a body is missing is computed in the scan
    and only capture metadata crosses the shuffle.  The result names each row
    by its metadata (``html_chars`` instead of the body); the capture store
    keeps the bodies.
    """
    sites = site_profiles.select("site").distinct().withColumn("_profiled", F.lit(True))
    rows = materialize(captures.select(
        "page_id", "site", "url", "status", "timed_out", "fetched_at",
        F.length("html").cast("bigint").alias("html_chars"),
        F.monotonically_increasing_id().alias("_rid"),
    ), "capture-rows")
    first = rows.groupBy("page_id").agg(F.min("_rid").alias("_first"))
    df = rows.join(first, "page_id").join(sites, "site", "left")
    status = effective_status(F.col("status"), F.col("timed_out"))
    host = url_host(F.col("url"))
    good_url = F.coalesce(F.col("url").rlike(r"^https?://[^/?#]") & host.isNotNull(), F.lit(False))
    reason = (
        F.when(F.col("_rid") != F.col("_first"), F.lit("repeat"))
        .when(F.col("_profiled").isNull(), F.lit("unknown_site"))
        .when(F.coalesce(F.col("html_chars"), F.lit(0)) == 0, F.lit("no_body"))
        .when(~good_url, F.lit("bad_url"))
        .when(~admitted(status), F.lit("status_dropped"))
    )
    return df.select(
        "page_id", "site", "url", "status", "timed_out", "fetched_at", "html_chars",
        reason.alias("reason"), reason.isNotNull().alias("quarantined"),
    )
