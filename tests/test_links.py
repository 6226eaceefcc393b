"""Links, routing, URL keys and crawl reach against plain-Python restatements."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest

import brute
from conftest import SF0001, table_dirs
from pagemill import session as sess
from pagemill.functions.html import scan_page
from pagemill.operators import links as lk


@pytest.fixture(scope="module", params=table_dirs())
def data(request):
    root = request.param
    tables = brute.load(root)
    return root, tables, brute.page_table(tables)


def _expected_links(tables) -> set[tuple[int, int, str]]:
    caps = tables["captures"].drop_duplicates("page_id")
    out = set()
    for r in caps.itertuples():
        html = "" if r.timed_out else (r.html or "")
        if not html:
            continue
        for pos, u in enumerate(brute.page_links(r.url, scan_page(html, None, None)["hrefs"])):
            out.add((int(r.page_id), pos, u))
    return out


def test_first_matching_rule_wins_among_thousands(spark):
    rules = [("s", n, f"/page{n}$", [], True, False) for n in range(1, 5001)]
    rules += [("s", 5001, "/page", ["/page9999$"], False, True)]
    rules = spark.createDataFrame(
        rules, "site string, rule_no int, allow string, deny array<string>, is_article boolean, follow boolean"
    )
    urls = [("s", "http://s/page7"), ("s", "http://s/page5000"), ("s", "http://s/page6000"),
            ("s", "http://s/page9999"), ("other", "http://s/page7")]
    links = spark.createDataFrame([(i, i, *u) for i, u in enumerate(urls)], "page_id long, pos int, site string, dst_url string")
    got = {r.page_id: (r.rule_no, r.is_article, r.follow) for r in lk.route_urls(links, rules).collect()}
    assert got == {0: (7, True, False), 1: (5000, True, False), 2: (5001, False, True)}


@pytest.fixture()
def deep_site(spark):
    """A made-up site of pages 0 to 10 that link to the next and to the seed, page 0; page 2 also skips to page 5, and 10 is not captured."""
    folder = sess.new_run_dir(spark, "input")

    def write(name: str, rows: list[dict]) -> None:
        schema = spark.read.parquet(f"{SF0001}/{name}.parquet").schema
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")

    links = {k: [k + 1, 0, *([5] if k == 2 else [])] for k in range(10)}
    profile = spark.read.parquet(f"{SF0001}/site_profiles.parquet").first().asDict()
    write("site_profiles", [profile | {"site": "deep", "allowed_domains": ["deep.example"], "max_depth": None}])
    write("seeds", [{"site": "deep", "url": "http://deep.example/0", "depth": 0}])
    write("url_rules", [{"site": "deep", "rule_no": 1, "allow": "/", "deny": [], "is_article": False, "follow": True}])
    write("captures", [
        {"page_id": k, "site": "deep", "url": f"http://deep.example/{k}", "status": 200, "timed_out": False,
         "fetched_at": datetime(2024, 1, 1), "html": "".join(f'<a href="/{to}">x</a>' for to in found)}
        for k, found in links.items()
    ])
    return folder
