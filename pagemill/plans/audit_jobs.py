"""What became of captured articles: their versions over time, and those that rules kept out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill import session as sess
from pagemill.functions.text import host_allowed, url_host, url_key
from pagemill.operators import links as lk
from pagemill.operators.listings import expand_listing
from pagemill.plans import ingest as ing
from pagemill.plans.pages import page_fields
from pagemill.sources import sinks
from pagemill.sources.tables import Tables

VERSIONED_PAGE = (
    "page_id long, site string, url_key string, fetched_at timestamp, title string, content string, content_len int"
)


def text_versions(pages: DataFrame) -> DataFrame:
    """(site, url_key, version, page_id, captures, valid_from, valid_to) of each article's versions.

    Captures of a url follow each other by ``fetched_at``, then ``page_id``; one
    whose title or content differs from the one before starts a version, also if
    an earlier text returns.  Contents are compared by digest, so only a short
    row per capture is sorted.
    """
    slim = pages.select("site", "url_key", "fetched_at", "page_id", "title", F.sha2("content", 256).alias("digest"))
    in_order = Window.partitionBy("site", "url_key").orderBy("fetched_at", "page_id")
    text = F.struct("title", "digest")
    starts = ~F.lag(text).over(in_order).eqNullSafe(text)
    numbered = slim.withColumn("starts", starts).withColumn("version", F.count_if("starts").over(in_order).cast("int"))
    versions = numbered.groupBy("site", "url_key", "version").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("first"), F.count("*").alias("captures")
    )
    following = Window.partitionBy("site", "url_key").orderBy("version")
    return versions.select(
        "site", "url_key", "version", "first.page_id", "captures", F.col("first.fetched_at").alias("valid_from"),
        F.lead("first.fetched_at").over(following).alias("valid_to"),
    )


def article_versions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each captured article with the time it was valid.

    ``out_dir`` keeps the text of each valid capture once, so captures may arrive
    in parts and late: each run adds those it hasn't seen and writes the corrected
    versions, with title and content, as a new committed table.
    """
    out = out_dir or sess.new_run_dir(spark, "versions")
    valid = page_fields(Tables(spark, root)).where("valid").select(
        "page_id", "site", url_key(F.col("url")).alias("url_key"), "fetched_at", "title", "content", "content_len"
    )
    if earlier := sinks.versions(spark, f"{out}/pages"):
        seen = spark.read.schema(VERSIONED_PAGE).parquet(*earlier)
        valid = valid.join(seen.select("page_id"), "page_id", "left_anti")
    sinks.write_version(valid, f"{out}/pages")
    pages = spark.read.schema(VERSIONED_PAGE).parquet(*sinks.versions(spark, f"{out}/pages"))
    texts = pages.select("page_id", "title", "content", "content_len")
    stored = sinks.write_version(text_versions(pages).join(texts, "page_id"), f"{out}/versions")
    return spark.read.parquet(stored).select(
        "site", "url_key", "version", "page_id", "title", "content_len", "captures", "valid_from", "valid_to"
    )


def lost_articles(spark: SparkSession, root: str) -> DataFrame:
    """Valid articles that status, host or URL rules keep out, and what stopped them.

    One row per title that the target table has from nowhere else; the reason is
    that of its earliest page.  For a page whose first matching rule isn't an
    article rule, ``shadowed_rule`` is the first later one that would have let it in.
    """
    t = Tables(spark, root)
    listed = (
        expand_listing(t.listings, t.site_profiles, in_range_only=True)
        .select("site", "url").distinct().withColumn("listed", F.lit(True))
    )
    fields = page_fields(t).where("valid").select(
        "page_id", "site", "url", "fetched_at", "target_table", "title", "valid", "admitted", "allowed_domains"
    )
    rules, url = F.col("url_rules"), F.col("url")
    routed = (
        lk.with_site_rules(fields, "site", t.url_rules).join(listed, ["site", "url"], "left")
        .withColumn("route", lk.first_route(url, rules))
    )
    later = F.filter(rules, lambda rule: rule["is_article"] & (rule["rule_no"] > F.col("route.rule_no")))
    reason = (
        F.when(~F.col("admitted"), "status")
        .when(~host_allowed(url_host(url), F.col("allowed_domains")), "host")
        .when(rules.isNull(), F.when(F.col("listed").isNull(), "unlisted"))
        .when(F.col("route").isNull(), "no_rule")
        .when(~F.col("route.is_article"), "not_article")
    )
    pages = sess.materialize(
        routed.withColumn("reason", reason).withColumn("shadowed_rule", lk.first_route(url, later)["rule_no"])
        .select("page_id", "site", "fetched_at", "target_table", "title", "valid", "reason", "route.rule_no", "shadowed_rule"),
        "routed-articles",
    )
    key = ["target_table", "title"]
    # A candidate's title is stored already or is inserted now, so no other page of that title is lost.
    kept = ing.read_history(t.known_titles).unionByName(pages.where("reason IS NULL").select(*key))
    lost = pages.where("reason IS NOT NULL").join(kept, key, "left_anti")
    first = F.min(F.struct("fetched_at", "page_id", "reason", "rule_no", "shadowed_rule")).alias("first")
    by_rule = lambda c: F.when(F.col("first.reason") == "not_article", F.col(f"first.{c}")).alias(c)
    return lost.groupBy(*key).agg(first, F.count("*").alias("pages")).select(
        *key, "first.page_id", "pages", "first.reason", by_rule("rule_no"), by_rule("shadowed_rule")
    )
