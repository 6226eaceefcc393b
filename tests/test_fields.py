"""Every extracted field, per page, against the plain-Python restatement of the rules.

Runs over the sf0.01 tables and over the small odd copy (nulls, repeated
rows and keys).  The Spark side is the production plan; the Python side
applies the same rules one page at a time.
"""

from __future__ import annotations

import random

import pandas as pd
import pytest

import brute
from conftest import table_dirs
from pagemill.operators.classify import with_category
from pagemill.plans.pages import page_fields
from pagemill.sources.tables import Tables

FIELDS = ["title", "keyword", "description", "img_src", "content", "author", "release_time", "category", "valid"]


@pytest.fixture(scope="module", params=table_dirs())
def both(request, spark):
    root = request.param
    tables = brute.load(root)
    expected = brute.page_table(tables).set_index("page_id")
    got = page_fields(Tables(spark, root)).select("page_id", "has_html", *FIELDS).toPandas().set_index("page_id")
    return root, expected, got, tables


def test_same_pages(both):
    _, expected, got, _ = both
    assert sorted(got.index) == sorted(expected.index)
    assert got.index.is_unique


@pytest.mark.parametrize("field", FIELDS)
def test_field_matches(both, field):
    _, expected, got, _ = both
    joined = got[[field]].join(expected[[field]], rsuffix="_expected")
    a = joined[field].where(pd.notna(joined[field]), None)
    b = joined[f"{field}_expected"].where(pd.notna(joined[f"{field}_expected"]), None)
    bad = joined[[x != y for x, y in zip(a, b)]]
    assert bad.empty, bad.head(5).to_dict("index")


def test_fields_are_exercised(both):
    """The tables exercise the rules, not only their defaults."""
    root, expected, _, _ = both
    if "odd" in root:
        pytest.skip("the odd copy is too small to carry every case")
    e = expected[expected.has_html]
    assert e.title.ne("").sum() > 0
    assert e.img_src.notna().sum() > 0
    assert e.category.nunique() > 3
    assert e.valid.sum() > 0 and (~e.valid).sum() > 0


def test_first_category_rule_wins_among_thousands_of_terms(spark):
    rules = spark.createDataFrame(
        [("r", 2, "late", ["gold"], False), ("r", 1, "early", [f"term{i}" for i in range(5000)], True),
         ("r", 3, "none", [], False)],
        "rule_set string, priority int, label string, terms array<string>, padded boolean",
    )
    pages = spark.createDataFrame(
        [(1, "gold and term4999 here", "r"), (2, "gold and term4999", "r"), (3, "Gold", "r"), (4, "gold", None)],
        "page_id int, content string, rule_set string",
    ).selectExpr("*", "array('x') crumbs", "'body_rules' category_mode", "'' category_fixed", "'default' category_default")
    got = {r.page_id: r.category for r in with_category(pages, rules).collect()}
    assert got == {1: "early", 2: "late", 3: "default", 4: "default"}


def test_looked_up_phrases_hit_as_a_search_would(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("ab  ", k=n))
    sets = [(f"r{s}", p, f"{s}/{p}", [text(rng.randint(0, 4)) for _ in range(3)], rng.random() < 0.8) for s in range(6) for p in range(4)]
    pages = [(i, text(rng.randint(0, 12)), f"r{i % 6}") for i in range(300)]

    def first(body: str, rule_set: str) -> str:
        for name, _, label, terms, padded in sets:
            if name == rule_set and any((f" {t} " if padded else t) in body for t in terms):
                return label
        return "default"

    rules = spark.createDataFrame(sets, "rule_set string, priority int, label string, terms array<string>, padded boolean")
    rows = spark.createDataFrame(pages, "page_id int, content string, rule_set string").selectExpr(
        "*", "array('x') crumbs", "'body_rules' category_mode", "'' category_fixed", "'default' category_default"
    )
    got = {r.page_id: r.category for r in with_category(rows, rules).collect()}
    assert got == {i: first(body, rule_set) for i, body, rule_set in pages}


def test_cleanups_reach_the_gate(spark):
    from pyspark.sql import functions as F

    from conftest import SF001

    t = Tables(spark, SF001)
    swap = {"content": lambda c: F.when(F.col("site") == F.lit("no-such-site"), c).otherwise(F.lit(""))}
    rows = page_fields(t, cleanups=swap).select("content", "content_len", "valid").collect()
    assert all(r.content == "" and r.content_len == 0 and not r.valid for r in rows)
