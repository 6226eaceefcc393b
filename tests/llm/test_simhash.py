"""SimHash near-duplicates against pairwise comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pagemill.llm import simhash
from pagemill.llm.components import connected_components
from pagemill.llm.tables import SCHEMAS


def components(ids: list[int], prints: list[int], bits: int = 3) -> dict[int, int]:
    name = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if bin(x ^ y).count("1") <= bits and name[a] < name[b]:
                    name[b], changed = name[a], True
    return name


def test_fingerprint_bits_are_majorities():
    words = "the cat sat on the mat".split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash.fingerprint("The CAT\tsat  on the\nmat") == expected
    assert simhash.fingerprint("É b") == xxh64_intdigest("É b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_groups_match_pairwise_comparison():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 6, dtype=np.uint64)
    prints = np.concatenate([base, *[base ^ np.uint64(1 << int(k)) ^ np.uint64(1 << int(j)) for k, j in rng.integers(0, 63, (40, 2))]])
    found = simhash.near_groups(np.zeros(len(prints), int), prints, 3)
    expected = components(list(range(len(prints))), prints.tolist())
    assert found.tolist() == [expected[i] for i in range(len(prints))]


def test_split_keys_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(5)
    prints = sorted({int(1 << int(a) | 1 << int(b) | 1 << int(c)) for a, b, c in rng.integers(0, 62, (300, 3))})
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "print long, rep long")
    monkeypatch.setattr(simhash, "KEY_ROWS", 20)
    found = {r.node: r.component for r in connected_components(simhash.near_links(rows)).collect()}
    expected = components(list(range(len(prints))), prints)
    assert {i: found.get(i, i) for i in expected} == expected


def test_documents_of_every_kind(spark):
    text = "a long enough text about nothing at all that is copied once or twice"
    texts = [text, None, "", text.upper(), "something else entirely different from it", text, " "]
    docs = spark.createDataFrame([(10 - i, t, "en", None, 0) for i, t in enumerate(texts)], SCHEMAS["documents"])
    docs = docs.withColumn("print", F.lit(1)).withColumn("component_id", F.lit(2))
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {10: 5, 9: 4, 8: 4, 7: 5, 6: 6, 5: 5, 4: 4}
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 6]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    copied = "a long enough text about nothing at all that is copied once or twice"
    other, alone = "something else entirely different from it", "a third text that nobody has copied anywhere"
    rows = [(3, copied), (3, copied), (None, copied), (None, other), (None, other), (3, alone), (None, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], SCHEMAS["documents"]).repartition(3)
    kept = [(r.doc_id, r.text) for r in simhash.keep_first(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, copied), (None, other), (3, alone), (8, "")], key=str)
    found = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(3, 3)] * 3 + [(None, 3), (None, None), (None, None), (None, 8), (8, 8)], key=str)


def test_links_beside_a_missing_id(spark, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprints", lambda text, width=3: text.cast("long"))
    rows = [(None, "0"), (7, "1"), (5, "3"), (None, str(1 << 40 | 0xFFFF)), (6, str(0xFFFF << 20)), (6, str(0xFFFE << 20))]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], SCHEMAS["documents"])
    found = {(r.print, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(0, 5), (1, 5), (3, 5), (1 << 40 | 0xFFFF, None), (0xFFFF << 20, 6), (0xFFFE << 20, 6)}
    assert sorted(r.doc_id or 0 for r in simhash.keep_first(docs).collect()) == [0, 5, 6]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 101: 100}
