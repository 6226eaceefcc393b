"""Page-level plans: scan captured pages once and derive every article field.

``page_fields`` is the shared front of most jobs: captures of profiled sites
joined to their profile (a small table, broadcast by Spark's own size check),
scanned once, turned into fields by column expressions, then collapsed to one
row per page_id after the heavy ``html`` and scan columns are dropped, so the
dedup shuffle carries extracted text only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.operators.classify import with_category
from pagemill.operators.fields import Cleanup, extract_fields, keywords_missing
from pagemill.operators.nodes import select_nodes, spread
from pagemill.operators.parts import PART_FIELDS, containers, with_choices, with_site_parts
from pagemill.session import broadcast_if_small
from pagemill.sources.captures import admitted, effective_html, effective_status
from pagemill.sources.tables import Tables

RUN_TS = datetime(2024, 2, 6, 12, 0, 0, tzinfo=timezone.utc)

# Columns of the per-page field table.
FIELD_COLUMNS = [
    "page_id", "site", "url", "fetched_at", "status", "admitted", "has_html", "html_not_null",
    "target_table", "layout", "be_from", "title", "keyword", "keyword_from_title", "description", "img_src",
    "content", "author", "release_time", "time_from_page", "crumbs", "category", "title_len", "content_len", "valid", "body_nodes", "links",
]

# Profile columns carried next to the fields for later steps.
PROFILE_CARRY = [
    "house_author", "image_mode", "image_error_status", "default_image", "category_mode",
    "rule_set", "category_default", "allowed_domains", "time_fallback", "min_content",
]


def page_fields(
    t: Tables,
    run_ts: datetime = RUN_TS,
    cleanups: Mapping[str, Cleanup] | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    page_parts: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct page_id of a profiled site, with every extracted field.

    Pages with a missing or empty body (timeouts included) are kept with
    empty fields; ``has_html`` tells them apart.  ``cleanups`` are extra
    ``Column -> Column`` functions per field (see ``extract_fields``).  ``keep``
    adds ``_keep`` to the captures joined to their profiles: only pages where
    it is true are scanned and returned.  With ``page_parts``, bodies and
    bylines come from the elements it names, and ``body_choice`` tells which.
    """
    caps = t.captures.select("page_id", "site", "url", "status", "timed_out", "fetched_at", "html")
    # Spread a small input over the cores before the profile columns are added.
    caps = spread(caps)
    # One row per site: broadcast (size checked), so the pages never move for it.
    prof = broadcast_if_small(t.site_profiles)
    df = caps.join(prof, "site")
    df = df.withColumn("_html", effective_html(F.col("html"), F.col("timed_out")))
    df = df.withColumn("has_html", F.length("_html") > 0)
    df = df.withColumn("html_not_null", F.col("html").isNotNull())
    df = df.withColumn("status", effective_status(F.col("status"), F.col("timed_out")))
    df = df.withColumn("admitted", admitted(F.col("status")))
    if keep:
        # Other pages go without their HTML past the scan, then out.  A filter
        # right here would become a condition of the profile join, which then
        # runs uncompiled and can fail to find the columns of the captures.
        df = keep(df).withColumn("_html", F.when(F.col("_keep"), F.col("_html")))
    if page_parts:
        df = with_site_parts(df, page_parts)
    df = select_nodes(df, "_html", containers(F.col("parts")) if page_parts else None)
    if keep:
        df = df.where("_keep")
    if page_parts:
        df = extract_fields(with_choices(df), run_ts, PART_FIELDS, cleanups)
    else:
        df = extract_fields(df, run_ts, cleanups)
    df = df.withColumn("keyword_from_title", keywords_missing())
    df = with_category(df, t.category_rules)
    df = df.withColumn(
        "valid",
        (F.col("title_len") >= 1)
        & (F.col("content_len") >= F.coalesce(F.col("min_content"), F.lit(0)))
        & (F.col("category") != ""),
    ).withColumn("valid", F.coalesce(F.col("valid"), F.lit(False)))
    df = df.withColumn("body_nodes", F.col("nodes.body_nodes")).withColumn("links", F.col("nodes.links"))
    cols = FIELD_COLUMNS + [c for c in PROFILE_CARRY if c not in FIELD_COLUMNS]
    return df.select(*cols, *(["body_choice"] if page_parts else [])).dropDuplicates(["page_id"])


def stored_fields(t: Tables, run_ts: datetime = RUN_TS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``page_fields`` written once to the shared checkpoint folder.

    The raw node arrays (``body_nodes``, ``links``) are left out unless named
    in ``keep``, so what is written holds extracted text only.  Jobs that use
    the fields in several branches start from this table.
    """
    from pagemill.session import materialize

    drop = [c for c in ("body_nodes", "links") if c not in keep]
    return materialize(page_fields(t, run_ts).drop(*drop))


def with_html(fields: DataFrame) -> DataFrame:
    """Rows of pages that have a non-empty body."""
    return fields.where(F.col("has_html"))
