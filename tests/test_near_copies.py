"""Near copies of article bodies, compared with all pairs."""

from __future__ import annotations

import random
import re

import pytest

from conftest import SF001
from pagemill.operators.near_copies import near_copies, shingles
from pagemill.plans import run_jobs
from pagemill.sources.tables import Tables

SCHEMA = "origin string, article_id long, target_table string, title string, content string"


def _partners(articles: list[tuple]) -> dict:
    """Every near copy of each article under another title, with its similarity."""
    texts = [(a, re.sub(r"\s+", " ", a[4].lower()).strip()) for a in articles if a[4] is not None]
    texts = [(a, shingles(t)) for a, t in texts if t]
    found: dict = {}
    for a, x in texts:
        for b, y in texts:
            if a[2] == b[2] and a[3] != b[3] and len(x & y) / len(x | y) >= 0.8:
                found.setdefault(a[:2], {})[b[:2]] = len(x & y) / len(x | y)
    return found


def _check(got: list, expected: dict, least: float = 0.95) -> None:
    assert len(got) == len({r[:2] for r in got})
    for r in got:
        assert expected[r.origin, r.article_id][r.near_origin, r.near_id] == r.similarity
    assert len(got) >= least * len(expected)


def test_near_copies_of_the_tables(spark):
    _, _, outcomes = run_jobs._run(spark, SF001, texts=True)
    new = outcomes.where("outcome = 'inserted'").selectExpr("'new'", "page_id", "target_table", "title", "content")
    stored = Tables(spark, SF001).stored_articles.dropDuplicates(["article_id"])
    rows = stored.selectExpr("'stored'", "article_id", "target_table", "title", "content").union(new).collect()
    got = run_jobs.body_near_duplicates(spark, SF001).collect()
    assert got
    _check(got, _partners([tuple(r) for r in rows]))


def test_large_groups_and_odd_bodies(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    notice = [word() for _ in range(60)]
    rows = [("new", i, "t", f"title {i}", " ".join(notice)) for i in range(300)]
    # Edited copies, alike to different degrees; a third of them keep one title.
    for i in range(300, 500):
        edited = [word() if rng.random() < rng.choice([0.0, 0.01, 0.05]) else w for w in notice] + [word()]
        rows.append(("new", i, "t", "same" if i % 3 == 0 else f"title {i}", " ".join(edited)))
    rows += [
        ("stored", 1, "t", "title x", " ".join(notice).upper() + "\n　"),  # case and white space don't count
        ("stored", 2, "u", "title y", " ".join(notice)),                       # alone in its table
        ("stored", 3, "t", "a", None), ("stored", 4, "t", "b", " \n"),
        ("stored", 5, "t", "c", "short"), ("stored", 6, "t", "d", "Short"), ("stored", 7, "t", "c", "short"),
    ]
    got = near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    _check(got, _partners(rows))
    assert {r.article_id for r in got if r.origin == "stored"} == {1, 5, 6, 7}


@pytest.mark.parametrize("rows", [[], [("new", 1, "t", "a", "text")]])
def test_nothing_to_compare(spark, rows):
    assert near_copies(spark.createDataFrame(rows, SCHEMA)).isEmpty()
