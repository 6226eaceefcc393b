"""The stored link graph: changes day by day, and scores."""

from __future__ import annotations

import numpy as np
import pytest

import brute
from pagemill import session as sess


def _scores(edges: set[tuple[str, str]]) -> dict[str, float]:
    """PageRank by 300 steps of its definition."""
    urls = sorted({u for edge in edges for u in edge})
    place = {u: i for i, u in enumerate(urls)}
    a, b = np.array([(place[x], place[y]) for x, y in edges]).T
    out = np.bincount(a, minlength=len(urls))
    score = np.full(len(urls), 1 / len(urls))
    for _ in range(300):
        after = np.full(len(urls), (0.15 + 0.85 * score[out == 0].sum()) / len(urls))
        np.add.at(after, b, 0.85 * score[a] / out[a])
        score = after
    return dict(zip(urls, score))


def test_edges_are_not_shuffled_by_joins_on_their_source(spark):
    edges = spark.createDataFrame([("s", f"a{i}", f"b{i}") for i in range(50)], "site string, src_key string, dst_key string")
    stored = sess.materialize_bucketed(edges, ["site", "src_key"], "test-edges")
    frontier = edges.select("site", "src_key").hint("merge")
    joined = frontier.join(stored, ["site", "src_key"])
    assert joined.count() == 50
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def _changes(root: str) -> dict:
    tables = brute.load(root)
    pages = brute.page_table(tables).sort_values(["fetched_at", "page_id"])
    rules, domains = tables["url_rules"], tables["site_profiles"].set_index("site").allowed_domains
    links: dict[tuple, set] = {}
    seen: set[tuple] = set()
    expected = {}
    for (day, site), rows in pages.groupby([pages.fetched_at.dt.date, "site"]):
        before = {k: v for k, v in links.items() if k[0] == site}
        new = set()
        for row in rows.itertuples():
            found = {
                brute.url_key(u) for u in brute.page_links(row.url, row.links)
                if brute.host_ok(brute.host_of(u), domains[site]) and brute.route(site, u, rules) is not None
            }
            links[site, brute.url_key(row.url)] = found
            new |= {(site, u) for u in found} - seen
        after = {k: v for k, v in links.items() if k[0] == site}
        seen |= new
        expected[day, site] = (
            sum(map(len, after.values())),
            sum(len(v - before.get(k, set())) for k, v in after.items()),
            sum(len(v - after[k]) for k, v in before.items()),
            len(new),
        )
    return expected
