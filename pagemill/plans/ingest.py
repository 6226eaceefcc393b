"""The article flow: candidates -> gate -> stored-title check -> first arrival wins.

Deduplication is by (target_table, title), so sites sharing a table
deduplicate against each other.  The survivor of a title is chosen with a
min-over-struct aggregate rather than a window: the aggregate is partial per
task, so a title shared by a huge number of pages is reduced before the
shuffle instead of being sorted in one task.  Winners are then joined back on
the title.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import epoch_seconds, host_allowed, url_host
from pagemill.operators.fields import Cleanup
from pagemill.operators.images import attach_images, chosen_fetches, render_image_tag
from pagemill.operators.links import may_be_article, with_site_rules
from pagemill.operators.listings import expand_listing
from pagemill.plans.pages import RUN_TS, page_fields
from pagemill.sources.tables import Tables


def collated(df: DataFrame, collation: str | None) -> DataFrame:
    """``df`` with ``title`` compared under ``collation`` (exact when None).

    A collation such as ``UNICODE_CI_AI_RTRIM`` makes the stored-title check
    and the first-arrival dedup blind to case, accents and trailing spaces,
    the way many database columns compare titles; joins and aggregates on the
    collated column need no other change.
    """
    return df if collation is None else df.withColumn("title", F.collate("title", collation))


def uncollated(df: DataFrame, collation: str | None) -> DataFrame:
    return df if collation is None else df.withColumn("title", F.collate("title", "UTF8_BINARY"))


def read_history(known_titles: DataFrame) -> DataFrame:
    """Distinct (target_table, title) already stored; exact comparison."""
    return (
        known_titles.where(F.col("title").isNotNull() & F.col("target_table").isNotNull())
        .select("target_table", "title")
        .distinct()
    )


def mark_known(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``known``: the (target_table, title) is already stored."""
    h = history.withColumn("known", F.lit(True))
    return rows.join(h, ["target_table", "title"], "left").withColumn(
        "known", F.coalesce(F.col("known"), F.lit(False))
    )


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Per (target_table, title): the earliest fetched_at, then smallest page_id.

    Returns (target_table, title, page_id, fetched_at, site, own_title, rows);
    ``own_title`` is the winner's title as written, which differs from the
    group's ``title`` only under a case- or accent-blind collation.
    """
    return (
        rows.groupBy("target_table", "title")
        .agg(
            F.min(F.struct("fetched_at", "page_id", "site", F.col("title").alias("own_title"))).alias("w"),
            F.count("*").alias("rows"),
        )
        .select("target_table", "title", "w.page_id", "w.fetched_at", "w.site", "w.own_title", "rows")
    )


def drop_known_titles(fields: DataFrame, history: DataFrame, collation: str | None = None) -> DataFrame:
    valid = fields.where(F.col("valid")).select("page_id", "site", "target_table", "title", "fetched_at")
    kept = collated(valid, collation).join(collated(history, collation), ["target_table", "title"], "left_anti")
    return uncollated(kept, collation)


def dedup_titles(fields: DataFrame, history: DataFrame, collation: str | None = None) -> DataFrame:
    """One row per title: the first arrival; ``title`` is the winner's own title."""
    fresh = collated(drop_known_titles(fields, history, collation), collation)
    firsts = first_arrivals(fresh).select(
        "target_table", F.col("own_title").alias("title"), "page_id", (F.col("rows") - 1).alias("dupes")
    )
    return uncollated(firsts, collation)


def candidate_fields(
    t: Tables, run_ts: datetime = RUN_TS, cleanups: Mapping[str, Cleanup] | None = None
) -> DataFrame:
    """Fields of the candidate pages: admitted status, allowed host, and an article URL.

    An article URL is one whose first matching URL rule has ``is_article``;
    for a site without URL rules it is a detail URL named by its listings.
    Status, host and URL rules are tested before the HTML is scanned.  The
    listed URLs, which grow with the data, are joined to the extracted fields,
    so that no page body is shuffled for them.
    """
    def keep(pages: DataFrame) -> DataFrame:
        allowed = host_allowed(url_host(F.col("url")), F.col("allowed_domains"))
        article = may_be_article(F.col("url"), F.col("url_rules"))
        ruled = with_site_rules(pages, "site", t.url_rules)
        return ruled.withColumn("_keep", F.col("admitted") & allowed & article).drop("url_rules")

    fields = page_fields(t, run_ts, cleanups, keep).drop("body_nodes", "links")
    ruled = t.url_rules.select("site").distinct().withColumn("_ruled", F.lit(True))
    listed = (
        expand_listing(t.listings, t.site_profiles, in_range_only=True)
        .select("site", "url").distinct().withColumn("_listed", F.lit(True))
    )
    return (
        fields.join(ruled, "site", "left").join(listed, ["site", "url"], "left")
        .where(F.col("_ruled") | F.col("_listed"))
        .drop("_ruled", "_listed")
    )


def outcomes(cands: DataFrame, history: DataFrame, collation: str | None = None) -> DataFrame:
    """Add ``known``, ``won``, ``title_winner_site`` and ``outcome`` (invalid, duplicate, inserted).

    Titles compare exactly unless a ``collation`` is given.  Only valid rows
    take part in the title joins: many invalid pages share an empty title.
    """
    valid = cands.where(F.col("valid"))
    df = mark_known(collated(valid, collation), collated(history, collation))
    fresh = df.where(~F.col("known")).select("page_id", "site", "target_table", "title", "fetched_at")
    # One join on the title key tells every row whether it won and which site
    # won its title (for cross-site counts); both sides are already
    # partitioned on that key by the history join and the aggregate.
    winners = first_arrivals(fresh).select(
        "target_table", "title", F.col("page_id").alias("_winner"), F.col("site").alias("title_winner_site")
    )
    df = df.join(winners, ["target_table", "title"], "left")
    df = df.withColumn("won", F.coalesce(F.col("page_id") == F.col("_winner"), F.lit(False))).drop("_winner")
    df = uncollated(df, collation).withColumn(
        "outcome", F.when(F.col("known") | ~F.col("won"), F.lit("duplicate")).otherwise(F.lit("inserted"))
    )
    invalid = cands.where(~F.col("valid")).select(
        "*", F.lit(False).alias("known"), F.lit(None).cast("string").alias("title_winner_site"),
        F.lit(False).alias("won"), F.lit("invalid").alias("outcome"),
    )
    return df.unionByName(invalid)


def inserted_articles(outc: DataFrame) -> DataFrame:
    return outc.where(F.col("outcome") == "inserted")


ARTICLE_COLUMNS = ["page_id", "site", "target_table", "title", "url", "category"]


def image_sources(t: Tables, fields: DataFrame, run_ts: datetime = RUN_TS) -> DataFrame:
    """Per page of a copy-mode site: chosen fetch and image source."""
    copy_pages = fields.where(F.col("image_mode") == "copy").select(
        "page_id", "site", "img_src", "image_error_status", "default_image", "html_not_null", "has_html"
    )
    return attach_images(copy_pages, chosen_fetches(t.image_fetches), run_ts)


def with_thumbid(fields: DataFrame, images: DataFrame) -> DataFrame:
    """Add ``thumbid`` for pages of CMS-layout sites."""
    img = images.select("page_id", F.col("image_src").alias("_copy_src"))
    df = fields.join(img, "page_id", "left")
    src = F.when(F.col("image_mode") == "copy", F.col("_copy_src")).otherwise(
        F.coalesce(F.col("img_src"), F.col("default_image"))
    )
    return df.withColumn("thumbid", render_image_tag(src, F.col("keyword"))).drop("_copy_src")


def to_cms_rows(rows: DataFrame, run_ts: datetime = RUN_TS) -> DataFrame:
    """The 12-column CMS layout (plus page_id and target_table)."""
    ct = F.lit(epoch_seconds(run_ts)).cast("double")
    return rows.where(F.col("layout") == "cms").select(
        "page_id",
        "title",
        F.concat(F.col("thumbid"), F.lit("\n"), F.col("content")).alias("content"),
        "author",
        F.col("release_time").alias("time"),
        F.col("keyword").alias("keywords"),
        "description",
        F.col("keyword").alias("tag"),
        F.col("url").alias("PageUrl"),
        "thumbid",
        "category",
        ct.alias("create_time"),
        "be_from",
        "target_table",
    )


def to_plain_rows(rows: DataFrame, run_ts: datetime = RUN_TS) -> DataFrame:
    """The 11-column plain layout (plus page_id and target_table)."""
    ct = F.lit(epoch_seconds(run_ts)).cast("double")
    return rows.where(F.col("layout") == "plain").select(
        "page_id",
        "title",
        "content",
        "author",
        "release_time",
        "keyword",
        "description",
        "url",
        F.coalesce(F.col("img_src"), F.lit("")).alias("img_src"),
        "category",
        ct.alias("create_time"),
        "be_from",
        "target_table",
    )


CMS_COLUMNS = ["page_id", "title", "content", "author", "time", "keywords", "description", "tag",
               "PageUrl", "thumbid", "category", "create_time", "be_from"]
PLAIN_COLUMNS = ["page_id", "title", "content", "author", "release_time", "keyword", "description",
                 "url", "img_src", "category", "create_time", "be_from"]
