"""Incremental runs: stream equals batch across a restart, and replays are idempotent."""

from __future__ import annotations

import os
import time
import uuid

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import SF001
from pagemill import session as sess
from pagemill.plans import run_jobs
from pagemill.sources.tables import SCHEMAS, Tables
from pagemill.streaming import update_run


def _write_part(caps: pd.DataFrame, path: str) -> None:
    schema = pa.schema([
        ("page_id", pa.int64()), ("site", pa.string()), ("url", pa.string()), ("status", pa.int32()),
        ("timed_out", pa.bool_()), ("fetched_at", pa.timestamp("us", tz="UTC")), ("html", pa.string()),
    ])
    pq.write_table(pa.Table.from_pandas(caps, schema=schema, preserve_index=False), path)
    time.sleep(1.1)  # distinct modification times keep the file order


@pytest.fixture(scope="module")
def streamed(spark):
    base = f"{sess.shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    src, out, out_all = f"{base}/src", f"{base}/out", f"{base}/out_all"
    os.makedirs(src)
    caps = pd.read_parquet(f"{SF001}/captures.parquet").sort_values(["fetched_at", "page_id"], kind="stable")
    n = len(caps)
    parts = [caps.iloc[: n // 3], caps.iloc[n // 3 : 2 * n // 3], caps.iloc[2 * n // 3 :]]
    _write_part(parts[0], f"{src}/part-0.parquet")
    _write_part(parts[1], f"{src}/part-1.parquet")
    update_run.run_update(spark, SF001, src, out, max_files_per_trigger=1)
    update_run.run_update(spark, SF001, src, out_all, max_files_per_trigger=1, articles_only=False)
    first = update_run.accepted_rows(spark, out).count()
    _write_part(parts[2], f"{src}/part-2.parquet")
    # A restart: the same checkpoint, only the new file is read.
    update_run.run_update(spark, SF001, src, out, max_files_per_trigger=1)
    update_run.run_update(spark, SF001, src, out_all, max_files_per_trigger=1, articles_only=False)
    return {"src": src, "out": out, "out_all": out_all, "first": first, "parts": parts}


def test_stream_equals_batch_in_fetch_order(spark, streamed):
    acc = update_run.accepted_rows(spark, streamed["out"]).toPandas()
    batches = sorted(acc.batch_id.unique())
    assert len(batches) == 3
    assert streamed["first"] < len(acc)
    batch = run_jobs.inserted(spark, SF001).toPandas()
    assert not acc.duplicated(["target_table", "title"]).any()
    assert sorted(acc.page_id) == sorted(batch.page_id)


def test_dedup_stream_equals_batch_dedup(spark, streamed):
    from pagemill.plans import ingest as ing
    from pagemill.plans.pages import page_fields

    acc = update_run.accepted_rows(spark, streamed["out_all"]).toPandas()
    t = Tables(spark, SF001)
    expected = ing.dedup_titles(page_fields(t), ing.read_history(t.known_titles)).toPandas()
    assert sorted(zip(acc.target_table, acc.title, acc.page_id)) == sorted(
        zip(expected.target_table, expected.title, expected.page_id)
    )


def test_summary_counts_every_page_once(spark, streamed):
    summary = update_run.summary(spark, streamed["out"]).toPandas().set_index("site")
    report = run_jobs.run_report(spark, SF001).toPandas().set_index("site")
    assert (summary.total == report.total).all()
    assert (summary.invalid == report.invalid).all()
    assert summary.inserted.sum() == update_run.accepted_rows(spark, streamed["out"]).count()


def test_replayed_batch_changes_nothing(spark, streamed):
    out = streamed["out"]
    before = sorted(map(tuple, update_run.accepted_rows(spark, out).select("page_id", "batch_id").collect()))
    summary_before = sorted(map(tuple, update_run.summary(spark, out).collect()))
    # The batch exactly as the stream handed it over.
    src = streamed["src"]
    part = spark.read.schema(SCHEMAS["captures"]).parquet(f"{src}/part-1.parquet")
    update_run._process_batch(part, 1, Tables(spark, SF001), out, update_run.RUN_TS, True)
    after = sorted(map(tuple, update_run.accepted_rows(spark, out).select("page_id", "batch_id").collect()))
    assert before == after
    assert sorted(map(tuple, update_run.summary(spark, out).collect())) == summary_before


def test_stream_appends_layout_rows_per_target_table(spark, streamed):
    out = streamed["out"]
    acc = {r.page_id for r in update_run.accepted_rows(spark, out).collect()}
    cms = spark.read.parquet(f"{out}/cms")
    plain = spark.read.parquet(f"{out}/plain")
    assert "target_table" in cms.columns and "batch_id" in cms.columns
    written = {r.page_id for r in cms.select("page_id").union(plain.select("page_id")).collect()}
    assert written == acc
    report = spark.read.parquet(f"{out}/image_report").collect()
    assert report and all(r.stored for r in report)


def test_titles_in_stream_state_survive_a_restart(spark):
    base = sess.new_run_dir(spark, "titles")
    known = spark.createDataFrame([("t", "stored")], "target_table string, title string")

    def arrive(*titles: str) -> list[str]:
        """Titles the stream accepts when these arrive, in a run of its own."""
        schema = "target_table string, title string"
        spark.createDataFrame([("t", x) for x in titles], schema).write.mode("append").parquet(f"{base}/in")
        fresh = update_run.fresh_titles(spark.readStream.schema(schema).parquet(f"{base}/in"), known)
        accepted: list[str] = []
        query = fresh.writeStream.foreachBatch(lambda rows, _: accepted.extend(r.title for r in rows.collect()))
        query.option("checkpointLocation", f"{base}/state").trigger(availableNow=True).start().awaitTermination()
        return sorted(accepted)

    assert arrive("a", "a", "stored", "b") == ["a", "b"]
    assert arrive("b", "Stored", "c", "a") == ["Stored", "c"]
