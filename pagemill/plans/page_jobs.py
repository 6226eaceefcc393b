"""Per-page jobs: capture reading and every extracted article field.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill import session as sess
from pagemill.functions.text import strip_ws, url_key
from pagemill.operators.classify import first_hit, rule_arrays
from pagemill.plans.pages import RUN_TS, page_fields, with_html
from pagemill.sources import captures as cap
from pagemill.sources import responses
from pagemill.sources.tables import Tables


# Reference SQL (DuckDB) for the jobs whose result plain SQL can state.
READ_CAPTURES_SQL = """
SELECT DISTINCT page_id, site, url,
       CASE WHEN timed_out THEN 500 ELSE status END AS status,
       fetched_at,
       CAST(length(CASE WHEN timed_out THEN '' ELSE coalesce(html, '') END) AS BIGINT) AS html_chars
FROM captures
"""

FILTER_STATUS_SQL = """
SELECT page_id, status,
       coalesce(status BETWEEN 200 AND 299 OR status IN (403, 404, 429, 500, 502, 503, 504, 505), false) AS admitted
FROM (SELECT DISTINCT page_id, CASE WHEN timed_out THEN 500 ELSE status END AS status FROM captures)
"""

TAG_SOURCE_SQL = """
SELECT c.page_id, c.url, p.be_from, p.target_table, p.layout
FROM (SELECT DISTINCT page_id, site, url FROM captures) c JOIN site_profiles p ON c.site = p.site
"""

CRAWL_STATUS_SUMMARY_SQL = """
SELECT site, status, count(*) AS pages, count(*) FILTER (WHERE timed_out) AS timed_out,
       coalesce(status BETWEEN 200 AND 299 OR status IN (403, 404, 429, 500, 502, 503, 504, 505), false) AS admitted
FROM (SELECT DISTINCT page_id, site, timed_out, CASE WHEN timed_out THEN 500 ELSE status END AS status FROM captures)
GROUP BY site, status
"""


SITE_ERROR_TREND_SQL = """
SELECT site, CAST(fetched_at AS DATE) AS day, count(*) AS captures,
       count(*) FILTER (WHERE timed_out) AS timed_out,
       count(*) FILTER (WHERE NOT coalesce(status BETWEEN 200 AND 299
                        OR status IN (403, 404, 429, 500, 502, 503, 504, 505), false)) AS dropped,
       count(*) FILTER (WHERE status IN (403, 429)) AS blocked,
       CAST(count(*) FILTER (WHERE NOT coalesce(status BETWEEN 200 AND 299
                        OR status IN (403, 404, 429, 500, 502, 503, 504, 505), false)) AS DOUBLE) / count(*) AS dropped_share
FROM (SELECT DISTINCT page_id, site, fetched_at, timed_out,
             CASE WHEN timed_out THEN 500 ELSE status END AS status FROM captures)
GROUP BY site, CAST(fetched_at AS DATE)
"""


def _fields(spark: SparkSession, root: str) -> DataFrame:
    return page_fields(Tables(spark, root), RUN_TS)


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captured responses with their effective status and body size."""
    return cap.read_captures(Tables(spark, root).captures)


def decode_responses(spark: SparkSession, root: str) -> DataFrame:
    """Text of the raw responses, decoded by their declared charset."""
    return responses.decode_responses(Tables(spark, root).raw_responses)


def filter_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each captured response is handed to parsing."""
    return cap.filter_status(Tables(spark, root).captures)


def quarantine_captures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split captures into usable and quarantined rows (with a reason).

    Both parts are written as separate tables below ``out_dir`` (a fresh
    folder under the checkpoint root when not given) and the result is read
    back from them.  The tables hold capture metadata and the reason, never
    the page bodies.
    """
    t = Tables(spark, root)
    out = out_dir or sess.new_run_dir(spark, "quarantine")
    df = sess.materialize(cap.quarantine_captures(t.captures, t.site_profiles), "labelled-captures")
    df.where(F.col("quarantined")).write.mode("overwrite").parquet(f"{out}/quarantined")
    df.where(~F.col("quarantined")).write.mode("overwrite").parquet(f"{out}/usable")
    back = spark.read.parquet(f"{out}/quarantined").unionByName(spark.read.parquet(f"{out}/usable"))
    return back.select("page_id", "reason", "quarantined")


def select_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Raw nodes of each page: metas, first h1, body paragraphs, image, time, crumbs, links."""
    f = with_html(_fields(spark, root))
    return f.select("page_id", "site", "body_nodes", "crumbs", "links", "img_src")


def extract_title(spark: SparkSession, root: str) -> DataFrame:
    return with_html(_fields(spark, root)).select("page_id", "title")


def extract_keywords(spark: SparkSession, root: str) -> DataFrame:
    return with_html(_fields(spark, root)).select("page_id", "keyword")


def extract_description(spark: SparkSession, root: str) -> DataFrame:
    return with_html(_fields(spark, root)).select("page_id", "description")


def extract_image_url(spark: SparkSession, root: str) -> DataFrame:
    return with_html(_fields(spark, root)).select("page_id", "img_src")


def extract_content(spark: SparkSession, root: str) -> DataFrame:
    return with_html(_fields(spark, root)).select("page_id", "content", F.col("content_len").cast("int"))


def extract_author(spark: SparkSession, root: str) -> DataFrame:
    return with_html(_fields(spark, root)).select("page_id", "author")


def extract_release_time(spark: SparkSession, root: str) -> DataFrame:
    return with_html(_fields(spark, root)).select("page_id", "release_time")


def tag_source(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pages = cap.distinct_pages(t.captures, "url", "site")
    prof = t.site_profiles.select("site", "be_from", "target_table", "layout")
    return pages.join(prof, "site").select("page_id", "url", "be_from", "target_table", "layout")


def classify_content(spark: SparkSession, root: str) -> DataFrame:
    f = _fields(spark, root)
    return f.where(F.col("category_mode") == "body_rules").select("page_id", "category")


def classify_breadcrumb(spark: SparkSession, root: str) -> DataFrame:
    f = _fields(spark, root)
    return f.where(F.col("category_mode").isin("breadcrumb_first", "breadcrumb_trail")).select(
        "page_id", "category"
    )


def assign_category(spark: SparkSession, root: str) -> DataFrame:
    return with_html(_fields(spark, root)).select("page_id", "category")


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return _fields(spark, root).select(
        "page_id", F.col("title_len").cast("int"), F.col("content_len").cast("int"), "category", "valid"
    )


def clean_nodes(spark: SparkSession, root: str, marker: str = "Advertisement") -> DataFrame:
    """Body nodes without marker nodes, newlines and wide spaces, each stripped, joined."""
    f = with_html(_fields(spark, root))
    kept = F.filter(F.col("body_nodes"), lambda n: ~n.contains(marker))
    cleaned = F.transform(kept, lambda n: strip_ws(F.regexp_replace(n, "[\\n\\x{a0}\\x{3000}]", "")))
    text = F.array_join(F.filter(cleaned, lambda n: n != ""), "")
    return f.select("page_id", text.alias("text"))


MAX_EMOJI = 20_000


def _demojize_udf(pairs: list[tuple[str, str]]):
    import re

    names = dict(pairs)
    alternation = "|".join(re.escape(e) for e in sorted(names, key=len, reverse=True))
    pattern = re.compile(alternation) if alternation else None

    def run(content: pd.Series) -> pd.DataFrame:
        out_text, out_n = [], []
        for c in content:
            if c is None or pattern is None:
                out_text.append(c)
                out_n.append(0)
                continue
            s, n = pattern.subn(lambda m: names[m.group(0)], c)
            out_text.append(s)
            out_n.append(n)
        return pd.DataFrame({"content": out_text, "replaced": out_n})

    return F.pandas_udf(run, "content string, replaced int")


def demojize_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Replace each emoji by its name, longest match first, scanning left to right.

    The name table holds at most one row per emoji; it is shipped inside the
    UDF; the replacement itself is a compiled alternation run per Arrow batch.
    Unicode has fewer than 4,000 emoji: a table of over ``MAX_EMOJI`` is an error.
    """
    t = Tables(spark, root)
    rows = t.emoji_names.where(F.col("emoji").isNotNull() & (F.col("emoji") != "")).limit(MAX_EMOJI + 1).collect()
    if len(rows) > MAX_EMOJI:
        raise ValueError(f"emoji_names has more than {MAX_EMOJI} rows")
    udf = _demojize_udf([(r["emoji"], r["name"]) for r in rows])
    f = with_html(page_fields(t, RUN_TS))
    return f.select("page_id", udf(F.col("content")).alias("d")).select("page_id", "d.content", "d.replaced")


def recapture_changes(spark: SparkSession, root: str) -> DataFrame:
    """URLs captured more than once whose title or body changed."""
    f = with_html(_fields(spark, root)).withColumn("url_key", url_key(F.col("url")))
    g = f.groupBy("url_key").agg(
        F.count("*").alias("versions"),
        F.countDistinct("title").alias("titles"),
        # A digest stands for the body, so long texts are not shuffled to be compared.
        F.countDistinct(F.sha2("content", 256)).alias("bodies"),
    )
    return g.where(F.col("versions") >= 2).withColumn(
        "changed", (F.col("titles") > 1) | (F.col("bodies") > 1)
    )


def release_time_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    f = with_html(_fields(spark, root))
    return f.groupBy("site").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("time_from_page")).alias("from_page"),
        F.count_if(~F.col("time_from_page")).alias("fallback"),
    )


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window

    v = _fields(spark, root).where(F.col("valid"))
    g = v.groupBy("site", "category").agg(F.count("*").alias("pages"))
    total = F.sum("pages").over(Window.partitionBy("site"))
    return g.withColumn("share", F.col("pages") / total)


def author_counts(spark: SparkSession, root: str) -> DataFrame:
    v = _fields(spark, root).where(F.col("valid"))
    return v.groupBy("site", "author").agg(
        F.count("*").alias("pages"), F.first(F.col("author") == F.col("house_author")).alias("is_house")
    )


def content_length_profile(spark: SparkSession, root: str) -> DataFrame:
    v = _fields(spark, root).where(F.col("valid"))
    return v.groupBy("site").agg(
        F.count("*").alias("pages"),
        F.min("content_len").cast("int").alias("min_len"),
        F.max("content_len").cast("int").alias("max_len"),
        F.avg("content_len").alias("mean_len"),
        F.percentile_approx("content_len", 0.5, 10000).cast("int").alias("median_len"),
    )


def duplicate_title_groups(spark: SparkSession, root: str) -> DataFrame:
    v = _fields(spark, root).where(F.col("valid"))
    g = v.groupBy("target_table", "title").agg(
        F.count("*").alias("pages"),
        F.countDistinct("site").alias("sites"),
        F.min(F.struct("fetched_at", "page_id")).getField("page_id").alias("first_page_id"),
    )
    return g.where(F.col("pages") >= 2)


def image_reuse(spark: SparkSession, root: str) -> DataFrame:
    f = with_html(_fields(spark, root)).where(F.col("img_src").isNotNull())
    g = f.groupBy("img_src").agg(F.count("*").alias("pages"), F.countDistinct("site").alias("sites"))
    return g.where(F.col("pages") >= 2)


def site_error_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per site and UTC day: distinct captures, timeouts, captures the crawl
    would not hand to parsing, captures refused as blocked (403, 429), and the
    dropped share, to spot a site starting to block or fail."""
    t = Tables(spark, root)
    pages = cap.distinct_pages(t.captures, "site", "fetched_at", "status", "timed_out")
    st = cap.effective_status(F.col("status"), F.col("timed_out"))
    dropped = ~cap.admitted(st)
    return (
        pages.groupBy("site", F.to_date("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("captures"),
            F.count_if(F.col("timed_out")).alias("timed_out"),
            F.count_if(dropped).alias("dropped"),
            F.count_if(F.coalesce(st.isin(403, 429), F.lit(False))).alias("blocked"),
        )
        .withColumn("dropped_share", F.col("dropped") / F.col("captures"))
    )


def crawl_status_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pages = cap.distinct_pages(t.captures, "site", "status", "timed_out")
    st = cap.effective_status(F.col("status"), F.col("timed_out"))
    return (
        pages.withColumn("status", st)
        .groupBy("site", "status")
        .agg(F.count("*").alias("pages"), F.count_if(F.col("timed_out")).alias("timed_out"))
        .withColumn("admitted", cap.admitted(F.col("status")))
    )


def rule_term_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per term of each body rule set in use: pages whose body it hits, and
    pages its rule decided.

    Each page lists the needles found in its body and, without a needle, the
    rule that decided it.  They are counted, gathered per rule, and joined to
    the rule table, which supplies the terms without a hit.
    """
    t = Tables(spark, root)
    in_use = t.site_profiles.where(F.col("category_mode") == "body_rules").select("rule_set").distinct()
    rules = rule_arrays(t.category_rules).join(in_use, "rule_set", "left_semi")
    pages = _fields(spark, root).where(F.col("category_mode") == "body_rules").select("rule_set", "content")

    def found(rule):
        hits = F.filter(rule["needles"], lambda needle: F.contains(F.col("content"), needle))
        return F.transform(hits, lambda needle: F.struct(rule["priority"].alias("priority"), needle.alias("needle")))

    decided = F.struct(
        first_hit(F.col("content"))["priority"].alias("priority"),
        F.lit(None).cast("string").alias("needle"),
    )
    counts = (
        pages.join(rules, "rule_set")
        .select("rule_set", F.explode(F.concat(F.flatten(F.transform("rules", found)), F.array(decided))).alias("hit"))
        .groupBy("rule_set", "hit.priority", "hit.needle").agg(F.count("*").alias("n"))
        .groupBy("rule_set", "priority").agg(
            F.max(F.when(F.col("needle").isNull(), F.col("n"))).alias("decided"),
            F.map_from_entries(
                F.collect_list(F.when(F.col("needle").isNotNull(), F.struct("needle", "n")))
            ).alias("hits"),
        )
    )
    terms = (
        t.category_rules.dropDuplicates(["rule_set", "priority"]).join(in_use, "rule_set", "left_semi")
        .join(counts, ["rule_set", "priority"], "left")
        .select("rule_set", "priority", "padded", "decided", "hits",
                F.explode(F.array_distinct(F.array_compact("terms"))).alias("term"))
    )
    needle = F.when(F.col("padded"), F.concat(F.lit(" "), F.col("term"), F.lit(" "))).otherwise(F.col("term"))
    return terms.select(
        "rule_set", "priority", "term",
        F.coalesce(F.try_element_at("hits", needle), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("decided", F.lit(0)).cast("bigint").alias("decided"),
    )


def validate_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Problems in site profiles, URL rules, category rules and seeds, one row each.

    Columns: scope (table), site, item (the offending value), problem.
    """
    t = Tables(spark, root)
    p = t.site_profiles
    checks = []

    def add(df: DataFrame, scope: str, item, problem: str) -> None:
        checks.append(df.select(F.lit(scope).alias("scope"), F.col("site"), F.coalesce(item.cast("string"), F.lit("")).alias("item"), F.lit(problem).alias("problem")))

    required = ["host", "target_table", "layout", "be_from", "title_meta", "keywords_meta", "body_class",
                "house_author", "time_fallback", "category_mode", "default_image", "image_mode", "image_reject"]
    for c in required:
        add(p.where(F.col(c).isNull()), "site_profiles", F.lit(c), "required setting missing")
    add(p.where(~F.col("layout").isin("cms", "plain")), "site_profiles", F.col("layout"), "unknown layout")
    add(p.where(~F.col("image_mode").isin("copy", "link", "url")), "site_profiles", F.col("image_mode"), "unknown image mode")
    add(p.where((F.col("image_mode") == "copy") & F.col("image_error_status").isNull()), "site_profiles",
        F.col("image_mode"), "copy mode without an error status")
    add(p.where(~F.col("time_fallback").isin("empty", "yesterday", "now_dash", "now_dot")), "site_profiles",
        F.col("time_fallback"), "unknown time fallback")
    add(p.where(F.col("time_meta").isNull() & F.col("time_class").isNull()), "site_profiles",
        F.lit("time"), "no release time source")
    modes = ("fixed", "body_rules", "breadcrumb_first", "breadcrumb_trail")
    add(p.where(~F.col("category_mode").isin(*modes)), "site_profiles", F.col("category_mode"), "unknown category mode")
    add(p.where((F.col("category_mode") == "fixed") & F.col("category_fixed").isNull()), "site_profiles",
        F.col("category_mode"), "fixed category missing")
    sets = t.category_rules.select("rule_set").distinct()
    ruled = p.where(F.col("category_mode").isin(*modes[1:]))
    add(ruled.join(sets, "rule_set", "left_anti"), "site_profiles", F.col("rule_set"), "rule set has no rules")
    add(p.where(F.col("listing_template").isNotNull() & ~F.col("listing_template").contains("{page}")),
        "site_profiles", F.col("listing_template"), "listing template without {page}")
    add(p.where(F.col("listing_template").isNotNull() & (F.col("detail_template").isNull() | ~F.coalesce(F.col("detail_template"), F.lit("")).contains("{id}"))),
        "site_profiles", F.col("detail_template"), "detail template without {id}")
    add(p.where(F.col("listing_template").isNotNull() & ~F.coalesce(F.col("listing_start") < F.col("listing_stop"), F.lit(False))),
        "site_profiles", F.concat_ws("..", F.col("listing_start"), F.col("listing_stop")), "empty listing range")
    rule_sites = t.url_rules.select("site").distinct()
    add(p.where(F.col("listing_template").isNull()).join(rule_sites, "site", "left_anti"), "site_profiles",
        F.lit("url_rules"), "no url rules and no listing: no page can be an article")

    r = t.url_rules
    add(r.join(p.select("site"), "site", "left_anti"), "url_rules", F.col("rule_no"), "rule for an unknown site")
    add(r.groupBy("site", "rule_no").agg(F.countDistinct("allow", "is_article", "follow").alias("n")).where(F.col("n") > 1),
        "url_rules", F.col("rule_no"), "conflicting rules share a rule number")
    catch_all = r.where(F.col("allow").isin("/.*", ".*", "/", "") & (F.size("deny") == 0)).groupBy("site").agg(F.min("rule_no").alias("first_catch_all"))
    add(r.join(catch_all, "site").where(F.col("rule_no") > F.col("first_catch_all")), "url_rules",
        F.col("rule_no"), "rule shadowed by an earlier catch-all rule")
    add(_invalid_patterns(r), "url_rules", F.col("pattern"), "invalid regular expression")

    c = t.category_rules
    add(c.where(F.size("terms") == 0).withColumn("site", F.lit(None).cast("string")), "category_rules",
        F.concat_ws("#", "rule_set", "priority"), "rule without terms")
    s = t.seeds.join(p.select("site", "allowed_domains"), "site", "left")
    add(s.where(F.col("allowed_domains").isNull()), "seeds", F.col("url"), "seed for an unknown site")
    from pagemill.functions.text import host_allowed, url_host
    add(s.where(F.col("allowed_domains").isNotNull() & ~host_allowed(url_host(F.col("url")), F.col("allowed_domains"))),
        "seeds", F.col("url"), "seed outside the allowed domains")

    out = checks[0]
    for d in checks[1:]:
        out = out.unionByName(d)
    return out


def _invalid_patterns(url_rules: DataFrame) -> DataFrame:
    """Rules whose allow or deny pattern does not compile as a Java regex.

    Patterns are compiled in a column, with the JVM's own regex engine, the one
    the routing uses.
    """
    pats = url_rules.select("site", F.explode(F.array_union(F.array("allow"), F.coalesce("deny", F.array().cast("array<string>")))).alias("pattern"))
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("pattern"))
    return pats.distinct().where(compiled.isNull())
