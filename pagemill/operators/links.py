"""Link operators: extract, domain filter, rule routing, URL keys.

Links come out of the same page scan as the article fields (already resolved
against the page URL); filtering, routing and de-duplication are built-in
expressions.  Each link gets its site's URL rules as one ordered array, and a
fold over it finds the winning rule, so a link stays one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import host_allowed, url_host, url_key, url_path
from pagemill.session import broadcast_if_small

# Extensions of media and documents that are never followed as pages.
MEDIA_EXTENSIONS = ("jpg", "jpeg", "png", "gif", "webp", "svg", "pdf", "mp3", "mp4", "zip")
_MEDIA_RE = r"(?i)\.(" + "|".join(MEDIA_EXTENSIONS) + r")$"

ROUTE_TYPE = "struct<rule_no:int,is_article:boolean,follow:boolean>"


def is_page_url(url: Column) -> Column:
    """True for an http(s) URL that is not a media file."""
    return url.rlike(r"^(?i)https?://") & ~F.coalesce(url_path(url).rlike(_MEDIA_RE), F.lit(False))


def page_links(links: Column) -> Column:
    """Keep http(s) links that are not media files, first occurrence only, in order."""
    return F.array_distinct(F.filter(links, is_page_url))


def extract_links(scanned: DataFrame) -> DataFrame:
    """(page_id, site, src_url, pos, dst_url) from a table with ``links`` per page."""
    return scanned.select(
        "page_id", "site", F.col("url").alias("src_url"),
        F.posexplode(page_links(F.col("links"))).alias("pos", "dst_url"),
    ).select("page_id", "site", "src_url", F.col("pos").cast("int"), "dst_url")


def filter_domains(links: DataFrame, site_profiles: DataFrame, keep: bool = True) -> DataFrame:
    """Keep links whose host is an allowed domain of the site or under one
    (``keep=False`` returns the others, with ``host``)."""
    domains = site_profiles.select("site", "allowed_domains")
    df = links.join(domains, "site", "left").withColumn("host", url_host(F.col("dst_url")))
    ok = host_allowed(F.col("host"), F.coalesce(F.col("allowed_domains"), F.array().cast("array<string>")))
    df = df.where(ok if keep else ~ok)
    cols = [c for c in links.columns] + ([] if keep else ["host"])
    return df.select(*cols)


def with_site_rules(df: DataFrame, site_col: str, url_rules: DataFrame) -> DataFrame:
    """Add ``url_rules``: the site's rules in order of rule_no; null for a site without rules."""
    rule = F.struct("rule_no", "allow", "deny", "is_article", "follow")
    rules = (
        url_rules.dropDuplicates(["site", "rule_no"])
        .groupBy(F.col("site").alias("_rule_site"))
        .agg(F.array_sort(F.collect_list(rule)).alias("url_rules"))
    )
    return df.join(broadcast_if_small(rules), F.col(site_col) == F.col("_rule_site"), "left").drop("_rule_site")


def first_route(url: Column, rules: Column) -> Column:
    """First rule whose allow regex finds a match and none of whose deny regexes
    does; null when none matches."""
    def matches(rule: Column) -> Column:
        denied = F.exists(rule["deny"], lambda pattern: F.regexp(url, pattern))
        return F.regexp(url, rule["allow"]) & ~F.coalesce(denied, F.lit(False))

    return F.aggregate(
        rules,
        F.lit(None).cast(ROUTE_TYPE),
        lambda found, rule: F.coalesce(
            found,
            F.when(matches(rule), F.struct(*[rule[c].alias(c) for c in ("rule_no", "is_article", "follow")])),
        ),
    )


def with_route(df: DataFrame, site_col: str, url_col: str, url_rules: DataFrame) -> DataFrame:
    """Add ``route`` = struct(rule_no, is_article, follow) of the winning rule, or null."""
    ruled = with_site_rules(df, site_col, url_rules)
    return ruled.withColumn("route", first_route(F.col(url_col), F.col("url_rules"))).drop("url_rules")


def may_be_article(url: Column, rules: Column) -> Column:
    """The winning rule says article, or the site has no rules."""
    return rules.isNull() | F.coalesce(first_route(url, rules)["is_article"], F.lit(False))


def route_urls(links: DataFrame, url_rules: DataFrame) -> DataFrame:
    routed = with_route(links, "site", "dst_url", url_rules).where(F.col("route").isNotNull())
    return routed.select(
        "page_id", "pos", "dst_url",
        F.col("route.rule_no").alias("rule_no"),
        F.col("route.is_article").alias("is_article"),
        F.col("route.follow").alias("follow"),
    )


def drop_seen_urls(routed_with_site: DataFrame) -> DataFrame:
    """One row per (site, url key): smallest url and first linking page.

    A plain aggregate: partial aggregation per task collapses a hot url before
    the shuffle.
    """
    return (
        routed_with_site.withColumn("url_key", url_key(F.col("dst_url")))
        .groupBy("site", "url_key")
        .agg(F.min("dst_url").alias("url"), F.min("page_id").alias("first_page_id"))
    )


def normalize_url_keys(captures: DataFrame) -> DataFrame:
    pairs = captures.select("url", "page_id").where(F.col("url").isNotNull()).distinct()
    return (
        pairs.groupBy("url")
        .agg(F.count("page_id").alias("captures"))
        .select("url", url_key(F.col("url")).alias("url_key"), url_host(F.col("url")).alias("host"), "captures")
    )


def top_linked_urls(kept_links: DataFrame, k: int = 20) -> DataFrame:
    """Per site, the k url keys with the most distinct linking pages.

    A ``row_number() <= k`` filter over the per-site window lets Spark insert
    a partial group limit before the shuffle, so each task forwards at most k
    rows per site and a site holding most links is never sorted in one task.
    """
    from pyspark.sql import Window

    inl = (
        kept_links.select("site", "page_id", url_key(F.col("dst_url")).alias("url_key"))
        .distinct()
        .groupBy("site", "url_key")
        .agg(F.count("*").alias("in_links"))
    )
    order = [F.col("in_links").desc(), F.col("url_key").asc()]
    ranked = inl.withColumn("rank", F.row_number().over(Window.partitionBy("site").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("site", "url_key", "in_links", F.col("rank").cast("int"))


def external_link_hosts(outside_links: DataFrame) -> DataFrame:
    return outside_links.groupBy("site", "host").agg(
        F.countDistinct("page_id").alias("pages"), F.count("*").alias("links")
    )
