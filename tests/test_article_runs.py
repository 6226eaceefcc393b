"""Runs on the append-only store: day by day, from undecoded responses, stopped and repeated."""

from __future__ import annotations

import pytest

import brute
from conftest import SF0001, SF001, table_dirs
from pagemill import session as sess
from pagemill.plans import article_runs, run_jobs
from pagemill.sources.runs import RunStore
from pagemill.sources.tables import Tables


def _by_day(root: str) -> dict:
    """Day and table: candidates, invalid, known, repeated, inserted and stored titles."""
    tables = brute.load(root)
    pages = brute.candidates(tables, brute.page_table(tables)).sort_values(["fetched_at", "page_id"])
    stored: dict[str, set] = {}
    for title in tables["known_titles"].itertuples():
        stored.setdefault(title.target_table, set()).add(title.title)
    expected = {}
    for day, of_day in pages.groupby(pages.fetched_at.dt.date):
        for table, rows in of_day.groupby("target_table"):
            before, new = stored.setdefault(table, set()), set()
            count = dict.fromkeys(("invalid", "known", "repeated", "inserted"), 0)
            for row in rows.itertuples():
                fate = "invalid" if not row.valid else "known" if row.title in before else "repeated" if row.title in new else "inserted"
                count[fate] += 1
                if fate == "inserted":
                    new.add(row.title)
            before |= new
            expected[day, table] = (len(rows), *count.values(), len(before))
    return expected


def test_backfill_matches_a_plain_loop(spark):
    root = table_dirs()[-1]
    out = sess.new_run_dir(spark, "backfill")
    rows = article_runs.backfill_by_day(spark, root, out).collect()
    assert {(r.day, r.target_table): tuple(r)[2:] for r in rows} == _by_day(root)


def test_finished_days_stay_and_inserts_add_up(spark):
    out = sess.new_run_dir(spark, "backfill")
    first = article_runs.backfill_by_day(spark, SF0001, out)
    store = RunStore(spark, out)
    runs = store.committed()
    assert sorted(map(tuple, article_runs.backfill_by_day(spark, SF0001, out).collect())) == sorted(map(tuple, first.collect()))
    assert store.committed() == runs
    inserted = run_jobs.inserted(spark, SF0001).count()
    assert store.read("history", article_runs.HISTORY).count() == inserted > 0
    assert store.read("cms", "page_id long").count() + store.read("plain", "page_id long").count() == inserted


def test_responses_are_inserted_once(spark):
    out = sess.new_run_dir(spark, "responses")
    first = article_runs.ingest_raw_responses(spark, SF001, out).toPandas()
    assert len(first) and not first.duplicated(["target_table", "title"]).any()
    known = {tuple(r) for r in Tables(spark, SF001).known_titles.select("target_table", "title").collect()}
    assert not known & set(zip(first.target_table, first.title))
    assert article_runs.ingest_raw_responses(spark, SF001, out, "again").isEmpty()
    with pytest.raises(ValueError):
        article_runs.ingest_raw_responses(spark, SF001, out, "again")


def test_a_run_stopped_between_writes_is_repeated_whole(spark, monkeypatch):
    out = sess.new_run_dir(spark, "stopped")

    def fail(*_):
        raise OSError("made up: the job ends before its commit")

    with monkeypatch.context() as stopped, pytest.raises(OSError):
        stopped.setattr(RunStore, "commit", fail)
        article_runs.ingest_raw_responses(spark, SF0001, out)
    store = RunStore(spark, out)
    assert not store.committed() and store.read("history", article_runs.HISTORY).isEmpty()
    repeated = article_runs.ingest_raw_responses(spark, SF0001, out)
    whole = article_runs.ingest_raw_responses(spark, SF0001)
    assert sorted(map(tuple, repeated.collect())) == sorted(map(tuple, whole.collect()))
    assert store.read("history", article_runs.HISTORY).count() == repeated.count() > 0
