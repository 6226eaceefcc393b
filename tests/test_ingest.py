"""The batch ingest: inserted rows, outcomes, reruns, numbering and dedup rules."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from conftest import SF0001, SF001, table_dirs
from pagemill import session as sess
from pagemill.plans import ingest as ing
from pagemill.plans import run_jobs


def fresh_dir(spark, label: str) -> str:
    return f"{sess.shared_dir(spark)}/{label}-{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("root", table_dirs())
def test_inserted_rows_match_brute(spark, root):
    tables = brute.load(root)
    expected = brute.inserted(tables, brute.page_table(tables))
    got = run_jobs.ingest_articles(spark, root, fresh_dir(spark, "ingest")).toPandas()
    assert sorted(got.page_id) == sorted(expected.page_id)
    assert not got.duplicated(["target_table", "title"]).any()
    merged = got.merge(expected[["page_id", "title", "category", "url"]], on="page_id", suffixes=("", "_e"))
    assert (merged.title == merged.title_e).all() and (merged.category == merged.category_e).all()


def test_outcomes_add_up(spark):
    outcomes = run_jobs.page_outcomes(spark, SF001).toPandas()
    report = run_jobs.run_report(spark, SF001).toPandas().set_index("site")
    inserted = run_jobs.inserted(spark, SF001).count()
    assert outcomes.page_id.is_unique
    assert set(outcomes.outcome) <= {"inserted", "duplicate", "invalid"}
    per_site = outcomes.groupby("site").size()
    for site, row in report.iterrows():
        assert row.total == row.inserted + row.duplicate + row.invalid
        assert row.total == per_site.get(site, 0)
    assert report.inserted.sum() == inserted == (outcomes.outcome == "inserted").sum()
    # Invalid pages never carry a title into the dedup.
    bad = outcomes[(outcomes.outcome == "inserted") & ((outcomes.title_len < 1) | (outcomes.category == ""))]
    assert bad.empty


def test_rerun_inserts_nothing(spark):
    out = fresh_dir(spark, "rerun")
    first = run_jobs.run_ingest(spark, SF0001, out)
    counts = {k: spark.read.parquet(first[k]).count() for k in ("cms", "plain")}
    assert sum(counts.values()) > 0
    ins_first = spark.read.parquet(first["outcomes"]).where(F.col("outcome") == "inserted").count()
    assert ins_first == sum(counts.values())
    second = run_jobs.run_ingest(spark, SF0001, out)
    assert spark.read.parquet(second["outcomes"]).where(F.col("outcome") == "inserted").count() == 0
    assert {k: spark.read.parquet(second[k]).count() for k in ("cms", "plain")} == counts


def test_number_inserts_matches_a_plain_window(spark):
    got = run_jobs.number_inserts(spark, SF001)
    ins = run_jobs.inserted(spark, SF001).select("page_id", "site", "fetched_at")
    w = Window.partitionBy("site").orderBy("fetched_at", "page_id")
    expected = ins.select("page_id", F.row_number().over(w).cast("bigint").alias("seq"))
    a = sorted(map(tuple, got.select("page_id", "seq").collect()))
    b = sorted(map(tuple, expected.collect()))
    assert a == b and len(a) > 0


def _rows(spark, rows):
    schema = "page_id bigint, site string, target_table string, title string, fetched_at timestamp, valid boolean"
    return spark.createDataFrame(rows, schema)


def test_first_arrival_and_exact_history(spark):
    t0, t1 = datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11)
    fields = _rows(spark, [
        (1, "a", "T", "Same", t1, True),
        (2, "b", "T", "Same", t0, True),      # earlier capture wins
        (3, "a", "T", "Tie", t0, True),
        (4, "a", "T", "Tie", t0, True),       # tie on time: smaller page_id wins
        (5, "a", "T", "Gone", t0, False),     # invalid page never claims a title
        (6, "a", "T", "Gone", t1, True),
        (7, "a", "T", "Stored", t0, True),    # already stored exactly
        (8, "a", "T", "stored", t0, True),    # case differs: kept
        (9, "a", "T", "Stored ", t0, True),   # trailing space differs: kept
        (10, "a", "U", "Stored", t0, True),   # other table: kept
    ])
    history = spark.createDataFrame([("T", "Stored"), ("T", "Stored")], "target_table string, title string")
    got = {(r.title, r.target_table): (r.page_id, r.dupes) for r in ing.dedup_titles(fields, ing.read_history(history)).collect()}
    assert got == {
        ("Same", "T"): (2, 1), ("Tie", "T"): (3, 1), ("Gone", "T"): (6, 0),
        ("stored", "T"): (8, 0), ("Stored ", "T"): (9, 0), ("Stored", "U"): (10, 0),
    }


def test_merge_history_is_stable(spark):
    out = fresh_dir(spark, "history")
    a = run_jobs.merge_history(spark, SF0001, out).collect()
    b = run_jobs.merge_history(spark, SF0001, out).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    keys = [(r.target_table, r.title) for r in a]
    assert len(keys) == len(set(keys))


def test_image_copy_round_trip(spark):
    import pyarrow.fs as pafs

    out = fresh_dir(spark, "images")
    rows = run_jobs.image_copy_job(spark, SF001, out).toPandas()
    assert rows.page_id.is_unique
    stored = rows[rows.stored]
    assert len(stored) > 0
    assert (stored.image_src == "https://media.example/" + stored.image_key).all()
    fetches = spark.read.parquet(f"{SF001}/image_fetches.parquet").toPandas()
    fetches = fetches.sort_values(["fetched_at", "status", "final_url"]).drop_duplicates("request_url", keep="last")
    body_of = dict(zip(fetches.request_url, fetches.body))
    fs, base = pafs.FileSystem.from_uri(out)
    for _, r in stored.drop_duplicates("image_key").iterrows():
        with fs.open_input_stream(f"{base}/{r.image_key}") as f:
            data = f.read()
        assert data == bytes(body_of[r.img_src])


def test_optional_collation_blocks_case_and_trailing_space_variants(spark):
    t0 = datetime(2024, 1, 1, 10)
    fields = _rows(spark, [
        (1, "a", "T", "Café news", t0, True),
        (2, "a", "T", "cafe NEWS ", t0, True),
        (3, "a", "T", "Stored ", t0, True),
        (4, "a", "T", "fresh", t0, True),
    ])
    history = spark.createDataFrame([("T", "Stored")], "target_table string, title string")
    exact = {r.page_id for r in ing.dedup_titles(fields, history).collect()}
    assert exact == {1, 2, 3, 4}
    loose = {(r.page_id, r.title) for r in ing.dedup_titles(fields, history, "UNICODE_CI_AI_RTRIM").collect()}
    assert loose == {(1, "Café news"), (4, "fresh")}
    cands = fields.withColumn("url", F.lit("u"))
    out = {r.page_id: r.outcome for r in ing.outcomes(cands, history, "UNICODE_CI_AI_RTRIM").collect()}
    assert out == {1: "inserted", 2: "duplicate", 3: "duplicate", 4: "inserted"}
