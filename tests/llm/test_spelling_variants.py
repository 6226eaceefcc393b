"""Spelling variants, compared with the distance of every two words."""

from __future__ import annotations

import random

import pytest

from pagemill.llm import spelling_variants
from pagemill.llm.spelling_variants import near_counts, variants, vocabulary, word_uses


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _expected(words: dict[str, int]) -> dict:
    found = {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if _one_edit(word, other))
        found[word] = (n, len(near), near[0][1] if near else None)
    return found


@pytest.mark.parametrize("group_rows", [spelling_variants.GROUP_ROWS, 20])
def test_near_words_match_brute_force(spark, monkeypatch, group_rows):
    # Small groups are cut into parts, as only very large ones are otherwise.
    monkeypatch.setattr(spelling_variants, "GROUP_ROWS", group_rows)
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(2, 8))): rng.randint(1, 40) for _ in range(700)}
    words |= {"x" * 3000: 2, "x" * 3001: 9, "y" + "x" * 3000: 1, "c": 1}
    rows = near_counts(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r.word: (r.n, r.n_near, r.near and r.near.word) for r in rows} == _expected(words)


def test_forms_and_roots(spark):
    uses = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 199, "abcdefghij": 2000, "Abcdefghij": 10, "zzzzzzz": 2, "zzzzzzy": 19, "rareword": 1, "short": 9}
    text = " ".join(f"{word} " * n for word, n in uses.items())
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.word: (r.form, r.root, r.n, r.form_n) for r in variants(docs).collect()}
    assert got == {
        "abcdefg": ("abcdefgh", "abcdefgh", 2, 20),
        "abcdefgh": (None, "abcdefgh", 20, None),      # the next is not ten times as frequent
        "abcdefghi": ("abcdefghij", "abcdefghij", 199, 2010),
        "abcdefghij": (None, "abcdefghij", 2010, None),
        "zzzzzzz": (None, "zzzzzzz", 2, None), "zzzzzzy": (None, "zzzzzzy", 19, None),
    }


def test_roots_follow_long_ways(spark):
    text = " ".join(f"{'abcdefghijk'[: 7 + k]} " * 10**k for k in range(1, 5))
    rows = variants(spark.createDataFrame([(text,)], "text string")).collect()
    assert {r.root for r in rows} == {"abcdefghijk"} and len(rows) == 4


def test_words():
    assert word_uses("Abcdefg-ABCDEFG Étudiant 1abcdef abcdefg中") == {"abcdefg": 3, "Étudiant": 1}
    assert not word_uses(None)


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert vocabulary(empty).isEmpty() and variants(empty).isEmpty()
