"""Article runs on an append-only store: day by day, and from undecoded responses.

Each run decides its candidates against the title history that earlier runs
left, writes outcomes, article rows and the new titles, and commits them all at
once.  A run that stopped half way is repeated; a committed one is not.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill import session as sess
from pagemill.functions.text import run_stamp
from pagemill.plans import ingest as ing
from pagemill.plans.pages import RUN_TS, page_fields
from pagemill.sources.responses import decode_bodies
from pagemill.sources.runs import Run, RunStore
from pagemill.sources.tables import Tables

HISTORY = "target_table string, title string, stored_at timestamp"
OUTCOMES = "page_id long, target_table string, outcome string"


def title_history(store: RunStore, known_titles: DataFrame) -> DataFrame:
    """Titles stored before any run and those that committed runs added, in one form."""
    return known_titles.select("target_table", "title", "stored_at").unionByName(store.read("history", HISTORY).drop("run"))


def run_articles(
    store: RunStore, run: str, candidates: DataFrame, known_titles: DataFrame, run_ts: datetime = RUN_TS
) -> None:
    """Insert the new articles among ``candidates`` as one committed run.

    ``candidates`` is a written table of page fields with ``thumbid``.  Writes
    ``outcomes`` (invalid, known, repeated or inserted), ``cms`` and ``plain``
    (article rows per target table) and ``history`` (the inserted titles).
    Titles are decided without the page texts, which join only the result.
    """
    attempt = store.start(run)
    titles = candidates.select("page_id", "site", "target_table", "title", "fetched_at", "valid")
    decided = ing.outcomes(titles, ing.read_history(title_history(store, known_titles)))
    outcome = F.when(F.col("outcome") != "duplicate", F.col("outcome")).when(F.col("known"), "known").otherwise("repeated")
    store.write(attempt, {"outcomes": decided.select("page_id", "target_table", outcome.alias("outcome"))})
    rows = inserted_rows(store, attempt, candidates)
    stored_at = F.lit(run_stamp(run_ts)).cast("timestamp").alias("stored_at")
    tables = {
        "cms": ing.to_cms_rows(rows, run_ts), "plain": ing.to_plain_rows(rows, run_ts),
        "history": rows.select("target_table", "title", stored_at),
    }
    store.write(attempt, tables, {"cms": "target_table", "plain": "target_table"})
    store.commit(attempt)


def inserted_rows(store: RunStore, run: Run, candidates: DataFrame) -> DataFrame:
    """The candidates that ``run`` inserts."""
    inserted = store.read("outcomes", OUTCOMES, [run]).where("outcome = 'inserted'")
    return candidates.join(inserted.select("page_id"), "page_id")


def _with_tags(t: Tables, fields: DataFrame) -> DataFrame:
    return ing.with_thumbid(fields, ing.image_sources(t, fields))


# ---------------------------------------------------------------------------
# Day by day
# ---------------------------------------------------------------------------

def run_days(spark: SparkSession, root: str, out_dir: str) -> RunStore:
    """Run every UTC date of the captures that has no committed run yet, in order."""
    t = Tables(spark, root)
    store = RunStore(spark, out_dir)
    fields = sess.materialize(ing.candidate_fields(t), "candidates")
    by_day = sess.new_run_dir(spark, "candidates-by-day")
    _with_tags(t, fields).withColumn("day", F.to_date("fetched_at")).repartition("day").write.partitionBy("day").parquet(by_day)
    pages = spark.read.parquet(by_day)
    # Of the titles stored before, only those that some candidate carries matter to any day.
    known = sess.materialize(t.known_titles.join(fields.where("valid"), ["target_table", "title"], "left_semi"), "known-titles")
    days: list[date] = [r.day for r in pages.select("day").distinct().orderBy("day").collect()]
    done = store.committed()
    for day in days:
        if str(day) not in done:
            run_articles(store, str(day), pages.where(F.col("day") == F.lit(day)), known)
    return store


def backfill_by_day(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Catch up on the captures day by day; per day and target table, what became of its pages.

    Each day reads the title history that the days before it left.  ``history``
    is the number of titles stored for the table after the day's run.  Calling
    it again with the same ``out_dir`` runs only days that aren't finished.
    """
    store = run_days(spark, root, out_dir or sess.new_run_dir(spark, "backfill"))
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in ("invalid", "known", "repeated", "inserted")]
    runs = store.read("outcomes", OUTCOMES).groupBy(F.col("run").cast("date").alias("day"), "target_table").agg(
        F.count("*").alias("candidates"), *counts
    )
    before = ing.read_history(Tables(spark, root).known_titles).groupBy("target_table").agg(F.count("*").alias("before"))
    so_far = F.sum("inserted").over(Window.partitionBy("target_table").orderBy("day"))
    history = (F.coalesce("before", F.lit(0)) + so_far).alias("history")
    return runs.join(before, "target_table", "left").select(
        "day", "target_table", "candidates", "invalid", "known", "repeated", "inserted", history
    )


# ---------------------------------------------------------------------------
# Undecoded responses
# ---------------------------------------------------------------------------

def response_fields(t: Tables, responses: DataFrame) -> DataFrame:
    """Page fields of undecoded responses, with bodies and bylines by the site's page parts.

    ``page_id`` is the response's id.  Responses are copies where ids are equal;
    they are reduced to one after extraction, so no page body is shuffled.
    """
    pages = decode_bodies(responses).select(
        F.col("response_id").alias("page_id"), "site", "url", "status", F.lit(False).alias("timed_out"), "fetched_at", "html"
    )
    return page_fields(t.with_table(captures=pages), page_parts=t.page_parts).drop("body_nodes", "links")


def _with_bodies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return response_fields(t, t.raw_responses.where(F.length("body") > 0))


def extract_body_choices(spark: SparkSession, root: str) -> DataFrame:
    """Each response's article body and which of its site's containers gave it."""
    return _with_bodies(spark, root).select(
        F.col("page_id").alias("response_id"), F.col("body_choice").alias("choice"), "content", "content_len"
    )


def extract_bylines(spark: SparkSession, root: str) -> DataFrame:
    """Each response's author by its site's byline elements."""
    return _with_bodies(spark, root).select(F.col("page_id").alias("response_id"), "author")


def run_responses(spark: SparkSession, root: str, store: RunStore, run: str) -> DataFrame:
    """Insert the new articles of undecoded responses as one run; returns the candidates."""
    t = Tables(spark, root)
    fields = response_fields(t, t.raw_responses).where("admitted")
    fields = sess.materialize(_with_tags(t, sess.materialize(fields, "response-fields")), "response-candidates")
    run_articles(store, run, fields, t.known_titles)
    return fields


def ingest_raw_responses(
    spark: SparkSession, root: str, out_dir: str | None = None, run: str = "responses"
) -> DataFrame:
    """Insert the new articles of undecoded responses and return those this run inserted.

    Every page is an article page.  Another ``run`` in the same ``out_dir`` reads
    the titles that earlier ones stored and inserts only what is new since.
    """
    store = RunStore(spark, out_dir or sess.new_run_dir(spark, "responses"))
    fields = run_responses(spark, root, store, run)
    return inserted_rows(store, store.committed()[run], fields).select(
        F.col("page_id").alias("response_id"), "site", "target_table", "title", "author", "category", "content_len"
    )
