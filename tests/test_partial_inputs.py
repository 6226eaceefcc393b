"""Jobs over inputs that arrive in several files or leave an output without rows."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import SF0001
from pagemill import session as sess
from pagemill.plans import listing_jobs, run_jobs
from pagemill.sources.tables import SCHEMAS, read_table
from pagemill.streaming import update_run


@pytest.fixture()
def tables(spark):
    """A folder of links to the input tables, in which a test replaces some."""
    folder = f"{sess.shared_dir(spark)}/tables-{uuid.uuid4().hex[:8]}".removeprefix("file:")
    os.makedirs(folder)

    def build(**replaced):
        for name in SCHEMAS:
            path = f"{folder}/{name}.parquet"
            if name in replaced:
                replaced[name].write.parquet(path)
            else:
                os.symlink(f"{SF0001}/{name}.parquet", path)
        return folder

    return build


def test_stream_reads_captures_in_several_files(spark, tables):
    folder = tables(captures=read_table(spark, SF0001, "captures").repartition(3))
    found = {(r.target_table, r.title) for r in update_run.ingest_update_run(spark, folder).collect()}
    alone = {(r.target_table, r.title) for r in update_run.ingest_update_run(spark, SF0001).collect()}
    assert found and found == alone


def test_failed_listings_give_no_rows(spark, tables):
    folder = tables(listings=read_table(spark, SF0001, "listings").withColumn("status", F.lit(404)))
    assert listing_jobs.listing_ingest(spark, folder).count() == 0


def test_a_layout_without_rows_is_left_out(spark, tables):
    sites = read_table(spark, SF0001, "site_profiles").where(F.col("layout") == "cms")
    found = run_jobs.write_articles(spark, tables(site_profiles=sites)).collect()
    assert {r.layout for r in found} == {"cms"}


def test_images_are_stored_under_the_date_of_the_run(spark):
    out = sess.new_run_dir(spark, "dated")
    run_jobs.run_ingest(spark, SF0001, out, run_ts=datetime(2025, 3, 4))
    keys = [r[0] for r in spark.read.parquet(f"{out}/image_report").select("image_key").collect()]
    assert keys and all("20250304" in k for k in keys)
