"""Listing pages: page URLs, detail URLs from odd bodies, listing health."""

from __future__ import annotations

from datetime import datetime

from conftest import SF001
from pagemill.operators import listings as ls
from pagemill.plans import listing_jobs

PROFILE = "site string, listing_template string, listing_start int, listing_stop int, detail_template string"
LISTINGS = "site string, url string, page_no int, status int, fetched_at timestamp, body string"
T = datetime(2024, 1, 1)


def _profiles(spark):
    return spark.createDataFrame(
        [
            ("lst", "https://l.example/list?p={page}", 500, 1011, "https://l.example/a/{id}.html"),
            ("plain", None, None, None, None),
        ],
        PROFILE,
    )


def test_paginate_half_open_range(spark):
    rows = ls.paginate_urls(_profiles(spark)).orderBy("page_no").collect()
    assert len(rows) == 511
    assert rows[0].page_no == 500 and rows[-1].page_no == 1010
    assert rows[-1].url == "https://l.example/list?p=1010"


def test_expand_listing_skips_bad_entries_only(spark):
    # Invented listing bodies, including malformed and odd ones.
    bodies = [
        (1, 200, '{"code":0,"list":[{"id":123},{"id":"456"}]}'),
        (2, 200, '{"list":[{"id":1},5,{"name":"x"},{"id":null},{"id":true},{"id":{"a":1}},{"id":"7"}]}'),
        (3, 404, '{"list":[{"id":9}]}'),
        (4, 500, None),
        (5, 200, None),
        (6, 200, ""),
        (7, 200, '{"list":[{"id":1}'),
        (8, 200, '{"list":[]}'),
        (9, 200, '{"code":1}'),
        (1, 200, '{"code":0,"list":[{"id":123},{"id":"456"}]}'),
    ]
    df = spark.createDataFrame(
        [("lst", f"https://l.example/list?p={n}", n, s, T, b) for n, s, b in bodies], LISTINGS
    )
    got = sorted((r.listing_url[-1:], r.pos, r.id, r.url) for r in ls.expand_listing(df, _profiles(spark)).collect())
    assert got == sorted([
        ("1", 0, "123", "https://l.example/a/123.html"),
        ("1", 1, "456", "https://l.example/a/456.html"),
        ("1", 0, "123", "https://l.example/a/123.html"),
        ("1", 1, "456", "https://l.example/a/456.html"),
        ("2", 0, "1", "https://l.example/a/1.html"),
        ("2", 6, "7", "https://l.example/a/7.html"),
    ])
    health = {r.page_no: (r.fetches, r.usable, r.urls) for r in ls.listing_health(df, _profiles(spark)).collect()}
    assert health[1] == (2, 2, 4)
    assert health[2] == (1, 1, 2)
    assert health[3] == (1, 0, 0)
    assert health[7] == (1, 0, 0)
    assert health[8] == (1, 1, 0)
    assert health[9] == (1, 0, 0)


def test_listing_ingest_is_the_listing_part_of_the_batch_run(spark):
    from pagemill.plans import run_jobs

    listing_sites = {r.site for r in spark.read.parquet(f"{SF001}/site_profiles.parquet")
                     .where("listing_template is not null").collect()}
    batch = {r.page_id for r in run_jobs.inserted(spark, SF001).collect() if r.site in listing_sites}
    got = {r.page_id for r in listing_jobs.listing_ingest(spark, SF001).collect()}
    assert got == batch


def test_orphan_listing_ids_are_uncaptured(spark):
    orphans = listing_jobs.orphan_listing_ids(spark, SF001).collect()
    captured = {(r.site, r.url) for r in spark.read.parquet(f"{SF001}/captures.parquet").select("site", "url").collect()}
    assert orphans and all((r.site, r.url) not in captured and r.mentions >= 1 for r in orphans)


def test_numeric_ids_are_kept_as_written(spark):
    body = '{"list": [{"id": 12.50}, {"id" : 1e3 , "n": 1}, {"id": "0\\"id\\": 1.0,"}, {"id": -0.0}, {"id": true}, 5]}'
    row = spark.createDataFrame([(body,)], "body string").select(ls.listing_items("body").alias("i")).first()
    assert [e and e["id"] for e in row.i] == ["12.50", "1e3", '0"id": 1.0,', "-0.0", None, None]
