"""Hard negatives, compared with the scores of all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pagemill.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def _expected(rows: list[tuple], positives: int, negatives: int) -> set[tuple]:
    usable = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = ([math.floor(256 * x) for x in vector], label)
    found = set()
    for anchor, (query, label) in usable.items():
        if anchor % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(query, v)), i, other) for i, (v, other) in usable.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            below = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score]
            found |= {(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(below[:negatives], 1)}
    return found


@pytest.mark.parametrize("block", [(hn.BLOCK_ROWS, hn.BLOCK_ANCHORS), (40, 7)])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block[0])
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block[1])
    rng = random.Random(4)
    vector = lambda: [rng.randint(-2, 6) / 8 for _ in range(4)]
    rows = [(i, vector(), rng.randrange(3), 0) for i in range(300)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], i % 2, 0) for i in range(300, 400)]  # ties
    rows += [
        (400, None, 1, 0), (410, vector(), None, 0), (None, vector(), 1, 0), (420, [1.0, None, 0.0, 0.0], 1, 0),
        (430, [math.nan, 0.0, 0.0, 0.0], 1, 0), (440, [math.inf, 0.0, 0.0, 0.0], 1, 0), (450, [0.5], 1, 0), (460, vector(), 9, 0),
    ]
    rows.append(rows[0])
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _expected(rows, hn.POSITIVES, hn.NEGATIVES)


def test_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).isEmpty()
