"""Run-level jobs: the whole batch ingest, its outputs and its reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill import session as sess
from pagemill.operators.images import image_bodies, image_key as image_key_col, write_images as store_images
from pagemill.operators.fields import Cleanup
from pagemill.operators.near_copies import near_copies
from pagemill.functions.text import run_stamp
from pagemill.operators.numbering import number_rows
from pagemill.plans import ingest as ing
from pagemill.plans.pages import RUN_TS, page_fields, stored_fields, with_html
from pagemill.sources import sinks
from pagemill.sources.tables import Tables


READ_HISTORY_SQL = """
SELECT DISTINCT target_table, title FROM known_titles WHERE title IS NOT NULL AND target_table IS NOT NULL
"""

HISTORY_DUPLICATES_SQL = """
SELECT target_table, title, count(*) AS copies, min(stored_at) AS first_stored, max(stored_at) AS last_stored
FROM known_titles GROUP BY target_table, title HAVING count(*) >= 2
"""

IMAGE_KEY_SQL = """
SELECT DISTINCT final_url, '20240206/' || md5(final_url) || '.jpg' AS image_key FROM image_fetches
"""


# ---------------------------------------------------------------------------
# Lazy views of one run (no writes)
# ---------------------------------------------------------------------------

def _run(spark: SparkSession, root: str, texts: bool = False):
    """Tables, stored candidate pages and their outcomes; article texts only with ``texts``."""
    t = Tables(spark, root)
    fields = ing.candidate_fields(t)
    if not texts:
        fields = fields.drop("content", "description", "crumbs")
    fields = sess.materialize(fields, "candidates")
    return t, fields, ing.outcomes(fields, ing.read_history(t.known_titles))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return ing.read_history(Tables(spark, root).known_titles)


def drop_known_titles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = ing.drop_known_titles(page_fields(t), ing.read_history(t.known_titles))
    return rows.select("page_id", "target_table", "title")


def dedup_titles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ing.dedup_titles(page_fields(t), ing.read_history(t.known_titles))


def page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t, fields, outc = _run(spark, root)
    img = ing.image_sources(t, fields).select("page_id", F.col("usable").alias("image_ok"))
    return outc.join(img, "page_id", "left").select(
        "page_id", "site", "url", "outcome", "status",
        F.col("title_len").cast("int"), F.col("content_len").cast("int"), "category",
        F.when(F.col("image_mode") == "copy", F.coalesce(F.col("image_ok"), F.lit(False))).alias("image_ok"),
    )


def run_report(spark: SparkSession, root: str) -> DataFrame:
    t, _, outc = _run(spark, root)
    counts = outc.groupBy("site").agg(
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicate"),
        F.count_if(F.col("outcome") == "invalid").alias("invalid"),
    )
    sites = t.site_profiles.select("site").distinct()
    df = sites.join(counts, "site", "left").na.fill(0, ["inserted", "duplicate", "invalid"])
    return df.withColumn("total", F.col("inserted") + F.col("duplicate") + F.col("invalid"))


def inserted(spark: SparkSession, root: str) -> DataFrame:
    """Rows the batch run inserts, without writing them."""
    _, _, outc = _run(spark, root)
    return ing.inserted_articles(outc)


def number_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Running number of each inserted article within its site, in arrival order."""
    rows = inserted(spark, root).select("page_id", "site", "fetched_at")
    return number_rows(rows, "site", ["fetched_at", "page_id"], "seq").select(
        "page_id", "site", "seq", F.date_format("fetched_at", "yyyy.MM.dd-HH:mm:ss").alias("logged_at")
    )


def merge_sites(spark: SparkSession, root: str) -> DataFrame:
    t, _, outc = _run(spark, root)
    feeders = t.site_profiles.groupBy("target_table").agg(F.countDistinct("site").alias("sites"))
    per_table = outc.groupBy("target_table").agg(
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(
            F.col("valid") & ~F.col("known") & ~F.col("won") & (F.col("title_winner_site") != F.col("site"))
        ).alias("cross_site_dupes"),
    )
    return (
        feeders.where(F.col("sites") >= 2)
        .join(per_table, "target_table", "left")
        .na.fill(0, ["inserted", "cross_site_dupes"])
        .select("target_table", "sites", "inserted", "cross_site_dupes")
    )


def articles_per_day(spark: SparkSession, root: str) -> DataFrame:
    ins = inserted(spark, root)
    return ins.groupBy("target_table", "category", F.to_date("fetched_at").alias("day")).agg(
        F.count("*").alias("articles")
    )


def keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    from pagemill.functions.text import strip_ws

    ins = inserted(spark, root)
    pieces = ins.select(
        "page_id", "target_table",
        F.explode(F.array_distinct(F.filter(F.transform(F.split("keyword", ",", -1), strip_ws), lambda p: p != ""))).alias("keyword"),
    )
    return pieces.groupBy("target_table", "keyword").agg(F.count("*").alias("articles"))


def body_words(text: Column) -> Column:
    """Words of a text: runs of letters and digits in lower case; a stretch of
    Han characters, which has no spaces, gives every pair of neighbours."""
    runs = F.regexp_extract_all(
        text, F.lit(r"[\p{IsHan}&&[\p{L}\p{Nd}]]+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"), F.lit(0)
    )

    def split(run: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(run) - 1)
        pairs = F.transform(starts, lambda i: run.substr(i, F.lit(2)))
        return (
            F.when(~run.rlike(r"^\p{IsHan}"), F.array(F.lower(run)))
            .when(F.length(run) > 1, pairs)
            .otherwise(F.array().cast("array<string>"))
        )

    return F.flatten(F.transform(runs, split))


def suggest_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` words that set each inserted article without keywords apart.

    A word weighs its uses in the body times ln(articles / articles with the
    word), both counted within the target table over all inserted articles.
    """
    _, _, outc = _run(spark, root, texts=True)
    articles = ing.inserted_articles(outc).select("page_id", "target_table", "keyword_from_title", "content")
    articles = sess.materialize(articles, "articles")
    uses = sess.materialize(
        articles.select("page_id", "target_table", "keyword_from_title", F.explode(body_words(F.col("content"))).alias("word"))
        .groupBy("page_id", "target_table", "keyword_from_title", "word").agg(F.count("*").alias("uses")),
        "word-uses",
    )
    having = uses.groupBy("target_table", "word").agg(F.count("*").alias("having"))
    total = articles.groupBy("target_table").agg(F.count("*").alias("total"))
    weighed = (
        uses.where("keyword_from_title").join(having, ["target_table", "word"]).join(total, "target_table")
        .withColumn("weight", F.round(F.col("uses") * F.log(F.col("total") / F.col("having")), 6))
        .where("weight > 0")
    )
    best = Window.partitionBy("page_id").orderBy(F.desc("weight"), "word")
    return weighed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "page_id", "rank", "word", "uses", "weight"
    )


def body_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Stored and new articles of a target table that are near copies under different titles."""
    t, _, outc = _run(spark, root, texts=True)
    new = ing.inserted_articles(outc).select(
        F.lit("new").alias("origin"), F.col("page_id").alias("article_id"), "target_table", "title", "content"
    )
    stored = t.stored_articles.dropDuplicates(["article_id"]).select(
        F.lit("stored").alias("origin"), "article_id", "target_table", "title", "content"
    )
    return near_copies(stored.unionByName(new))


def _fold(c):
    """Trailing U+0020 spaces removed, then Unicode lower case."""
    return F.lower(F.regexp_replace(c, " +\\z", ""))


def title_collation_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Inserted titles equal to a stored title once case and trailing spaces are ignored."""
    t = Tables(spark, root)
    ins = inserted(spark, root).select("page_id", "target_table", "title").withColumn("_f", _fold(F.col("title")))
    stored = (
        t.known_titles.where(F.col("title").isNotNull())
        .select("target_table", F.col("title").alias("stored_title"))
        .withColumn("_f", _fold(F.col("stored_title")))
        .groupBy("target_table", "_f")
        .agg(F.min("stored_title").alias("stored_title"))
    )
    return ins.join(stored, ["target_table", "_f"]).select("page_id", "target_table", "title", "stored_title")


def stale_history_titles(spark: SparkSession, root: str) -> DataFrame:
    """Stored titles that no valid page of the captures carries any more.

    Per target table, the stored (target_table, title) pairs with no valid
    extracted page of the same table and exactly the same title, with when
    each was first stored: candidates for pruning the duplicate check.
    """
    t = Tables(spark, root)
    current = page_fields(t).where(F.col("valid")).select("target_table", "title")
    stored = (
        t.known_titles.where(F.col("title").isNotNull())
        .groupBy("target_table", "title")
        .agg(F.min("stored_at").alias("first_stored"))
    )
    return stored.join(current, ["target_table", "title"], "left_anti")


def history_duplicates(spark: SparkSession, root: str) -> DataFrame:
    kt = Tables(spark, root).known_titles
    g = kt.groupBy("target_table", "title").agg(
        F.count("*").alias("copies"),
        F.min("stored_at").alias("first_stored"),
        F.max("stored_at").alias("last_stored"),
    )
    return g.where(F.col("copies") >= 2)


# ---------------------------------------------------------------------------
# Images
# ---------------------------------------------------------------------------

def image_key(spark: SparkSession, root: str) -> DataFrame:
    f = Tables(spark, root).image_fetches.select("final_url").distinct()
    return f.select("final_url", image_key_col(F.col("final_url"), RUN_TS).alias("image_key"))


def _image_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ing.image_sources(t, page_fields(t))


def attach_images(spark: SparkSession, root: str) -> DataFrame:
    rows = _image_rows(spark, root).where(F.col("has_html"))
    return rows.select("page_id", "fetch_status", "image_src")


def image_copy_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pair copy-mode articles with their image fetch and store usable bytes once per key."""
    t = Tables(spark, root)
    rows = ing.image_sources(t, stored_fields(t)).where(F.col("html_not_null"))
    out = out_dir or sess.new_run_dir(spark, "images")
    usable = rows.where(F.col("usable")).select("img_src", "image_key").distinct()
    stored = store_images(image_bodies(usable, t.image_fetches), out).select(
        "image_key", F.col("stored").alias("_stored")
    )
    stored = sess.materialize(stored, "stored-images")
    res = rows.join(stored, "image_key", "left")
    return res.select(
        "page_id", "img_src", "image_key", "image_src",
        (F.col("usable") & F.coalesce(F.col("_stored"), F.lit(False))).alias("stored"),
    )


def write_images(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    rows = ing.image_sources(t, page_fields(t)).where(F.col("html_not_null") & F.col("usable"))
    out = out_dir or sess.new_run_dir(spark, "images")
    keys = rows.select("img_src", "image_key").distinct()
    return store_images(image_bodies(keys, t.image_fetches), out)


def broken_images(spark: SparkSession, root: str) -> DataFrame:
    rows = _image_rows(spark, root).where(F.col("has_html"))
    return rows.groupBy("site", F.col("broken_reason").alias("reason")).agg(F.count("*").alias("pages"))


# ---------------------------------------------------------------------------
# Layouts and the written run
# ---------------------------------------------------------------------------

def _article_rows(t: Tables, fields: DataFrame, outc: DataFrame) -> DataFrame:
    ins = ing.inserted_articles(outc).select("page_id")
    imgs = ing.image_sources(t, fields)
    rows = fields.join(ins, "page_id")
    return ing.with_thumbid(rows, imgs)


def render_image_tag(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    fields = stored_fields(t)
    cms = with_html(fields).where(F.col("layout") == "cms")
    return ing.with_thumbid(cms, ing.image_sources(t, fields)).select("page_id", "thumbid")


def to_cms_rows(spark: SparkSession, root: str) -> DataFrame:
    t, fields, outc = _run(spark, root, texts=True)
    return ing.to_cms_rows(_article_rows(t, fields, outc)).select(*ing.CMS_COLUMNS)


def to_plain_rows(spark: SparkSession, root: str) -> DataFrame:
    t, fields, outc = _run(spark, root, texts=True)
    return ing.to_plain_rows(_article_rows(t, fields, outc)).select(*ing.PLAIN_COLUMNS)


def run_ingest(
    spark: SparkSession,
    root: str,
    out_dir: str,
    run_ts: datetime = RUN_TS,
    collation: str | None = None,
    cleanups: Mapping[str, Cleanup] | None = None,
) -> dict[str, str]:
    """The whole batch run, written below ``out_dir``.

    Steps: candidate pages with all fields are written once (cutting the
    lineage of the scan); outcomes per candidate are written; inserted rows
    are appended per target table in the CMS and plain roots (append-if-new
    on (target_table, title)); usable images are stored once per key; the
    inserted titles are appended to the title history, in the form of
    ``known_titles``, which a rerun reads, so a second run inserts nothing.  Titles
    compare exactly unless a ``collation`` (e.g. ``UNICODE_CI_AI_RTRIM``) is
    given; ``cleanups`` add per-field ``Column -> Column`` clean-ups.
    """
    t = Tables(spark, root)
    paths = {
        "work": f"{out_dir}/_work/candidates",
        "outcomes": f"{out_dir}/outcomes",
        "cms": f"{out_dir}/cms",
        "plain": f"{out_dir}/plain",
        "images": f"{out_dir}/images",
        "history": f"{out_dir}/history",
    }
    known = t.known_titles
    if earlier := sinks.versions(spark, paths["history"]):
        known = known.unionByName(spark.read.schema(known.schema).parquet(*earlier))
    history = ing.read_history(known)

    ing.candidate_fields(t, run_ts, cleanups).write.mode("overwrite").parquet(paths["work"])
    cands = spark.read.parquet(paths["work"])

    outc = ing.outcomes(cands, history, collation)
    imgs = ing.image_sources(t, cands, run_ts)
    report = outc.join(imgs.select("page_id", F.col("usable").alias("image_ok")), "page_id", "left").select(
        "page_id", "site", "target_table", "title", "url", "category", "outcome", "status",
        F.col("title_len").cast("int"), F.col("content_len").cast("int"),
        F.when(F.col("image_mode") == "copy", F.coalesce(F.col("image_ok"), F.lit(False))).alias("image_ok"),
        "fetched_at",
    )
    report.write.mode("overwrite").parquet(paths["outcomes"])
    outcomes_back = spark.read.parquet(paths["outcomes"])

    ins_ids = outcomes_back.where(F.col("outcome") == "inserted").select("page_id")
    rows = ing.with_thumbid(cands.join(ins_ids, "page_id"), imgs)
    sinks.append_new(ing.to_cms_rows(rows, run_ts), paths["cms"], ["target_table", "title"], "target_table")
    sinks.append_new(ing.to_plain_rows(rows, run_ts), paths["plain"], ["target_table", "title"], "target_table")

    keys = imgs.join(ins_ids, "page_id").where(F.col("usable")).select("img_src", "image_key").distinct()
    store_images(image_bodies(keys, t.image_fetches), paths["images"]).write.mode("append").parquet(
        f"{out_dir}/image_report"
    )

    stored_at = F.lit(run_stamp(run_ts)).cast("timestamp").alias("stored_at")
    new_titles = outcomes_back.where(F.col("outcome") == "inserted").select("target_table", "title", stored_at)
    sinks.write_version(new_titles, paths["history"])
    return paths


def ingest_articles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole batch ingest and return the inserted articles read back."""
    out = out_dir or sess.new_run_dir(spark, "ingest")
    paths = run_ingest(spark, root, out)
    back = spark.read.parquet(paths["outcomes"])
    return back.where(F.col("outcome") == "inserted").select(*ing.ARTICLE_COLUMNS)


def write_articles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the run's article rows per target table and count what reads back."""
    out = out_dir or sess.new_run_dir(spark, "articles")
    paths = run_ingest(spark, root, out)
    parts = []
    for layout in ("cms", "plain"):
        if sinks.path_exists(spark, paths[layout]):
            parts.append(
                # The schema is given: a layout without rows leaves no file to infer it from.
                spark.read.schema("page_id long, target_table string").parquet(paths[layout]).groupBy("target_table").agg(F.count("*").alias("rows"))
                .withColumn("layout", F.lit(layout))
            )
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.select("target_table", "layout", "rows")


def merge_history(spark: SparkSession, root: str, out_dir: str | None = None, run_ts: datetime = RUN_TS) -> DataFrame:
    """Stored titles plus this run's inserts, one row per pair, as a new committed version."""
    t = Tables(spark, root)
    out = out_dir or sess.new_run_dir(spark, "history")
    stored = t.known_titles.where(F.col("title").isNotNull()).groupBy("target_table", "title").agg(
        F.min("stored_at").alias("first_stored")
    )
    new = inserted(spark, root).select("target_table", "title").withColumn(
        "first_stored", F.lit(run_ts).cast("timestamp")
    )
    merged = stored.unionByName(new).groupBy("target_table", "title").agg(F.min("first_stored").alias("first_stored"))
    path = sinks.write_version(merged, out)
    return spark.read.parquet(path)
