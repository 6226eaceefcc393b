"""Near-duplicate documents by SimHash fingerprints, compared bit by bit.

Documents with one fingerprint collapse to one entry.  Two fingerprints that
differ in at most ``r`` bits agree on two of ``r + 2`` bit blocks, so entries
meet under one key for each pair of blocks.  Inside a key, fingerprints are
stored as vertical bit planes: one machine word holds one bit of 64
candidates, carry-save counters add up all 64 distances at once, and words in
which every distance is over the radius are abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pagemill.llm.components import connected_components
from pagemill.llm.tables import read_table
from pagemill.session import broadcast_if_small, materialize, ready

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints under one key that one task compares; more are split over tasks.
KEY_ROWS = 1 << 15
# (fingerprint, word of 64 candidates) pairs compared at a time.
CHUNK = 1 << 18

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased; words end at ASCII white space; a text of fewer words
    is one shingle; a null or blank text has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) > width else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column, as a signed long."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return of_batch(text)


def _bit_pairs(max_bits: int) -> list[int]:
    """Masks of two bit blocks each, one of which any two near fingerprints share."""
    cuts = [round(64 * k / (max_bits + 2)) for k in range(max_bits + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _close(prints: np.ndarray, planes: np.ndarray, row: np.ndarray, word: np.ndarray, over: np.ndarray, radius: int):
    """Rows and positions whose fingerprints differ in at most ``radius`` bits.

    ``over`` marks the candidates of each word that don't count.
    """
    n_counters = radius.bit_length()
    start = (1 << n_counters) - 1 - radius  # so that a counter overflows just beyond the radius
    counters = [np.full(len(row), ALL if start >> k & 1 else 0, np.uint64) for k in range(n_counters)]
    for b in range(64):
        bit = (prints[row] >> np.uint64(b)) & np.uint64(1)
        carry = planes[b, word] ^ (np.uint64(0) - bit)
        for k, c in enumerate(counters):
            counters[k], carry = c ^ carry, c & carry
        over = over | carry
        if b % 4 == 3:
            open_ = over != ALL
            if open_.mean() < 0.7:
                row, word, over = row[open_], word[open_], over[open_]
                counters = [c[open_] for c in counters]
    hit = np.flatnonzero(over != ALL)
    bits = np.unpackbits((~over[hit]).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, k = np.nonzero(bits)
    return row[hit][at], word[hit][at] * 64 + k


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each ``a`` and ``b``; ``root`` names each row's group."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def near_groups(key: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by ``key``, the first row of each row's group.

    Rows of one key whose fingerprints differ in at most ``radius`` bits share a
    group, as do rows connected through others.
    """
    n = len(key)
    root = np.arange(n)
    ends = np.searchsorted(key, key, side="right")
    planes = np.zeros((64, -(-n // 64)), np.uint64)
    for b in range(64):
        packed = np.packbits(((prints >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), bitorder="little")
        planes[b].view(np.uint8)[: len(packed)] = packed
    # Each row meets the later rows of its key, 64 at a time.
    first = (np.arange(n) + 1) // 64
    count = np.where(ends > np.arange(n) + 1, (ends - 1) // 64 - first + 1, 0)
    upto = np.cumsum(count)
    at = 0
    while at < n:
        stop = max(int(np.searchsorted(upto, (upto[at - 1] if at else 0) + CHUNK, side="right")), at + 1)
        rows = np.repeat(np.arange(at, stop), count[at:stop])
        if len(rows):
            nth = np.arange(len(rows)) - np.repeat(np.cumsum(count[at:stop]) - count[at:stop], count[at:stop])
            word = first[rows] + nth
            low = np.maximum(rows + 1 - 64 * word, 0).astype(np.uint64)
            high = np.maximum(64 * (word + 1) - ends[rows], 0).astype(np.uint64)
            _unite(root, *_close(prints, planes, rows, word, ~((ALL << low) & (ALL >> high)), radius))
        at = stop
    return root


def _links(keyed: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between representatives of near fingerprints.

    ``keyed`` has ``key``, ``part`` (of a split key), ``print`` and ``rep``, all
    rows of a key and part in one partition.  Each partition gives a link per
    row at most, never all pairs of a group.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = list(batches)
        if not sum(map(len, read)):
            return
        table = pa.Table.from_batches(read)
        key, part, prints, rep = (table[c].to_numpy() for c in ("key", "part", "print", "rep"))
        order = np.lexsort((part, key))
        changed = (np.diff(key[order]) != 0) | (np.diff(part[order]) != 0)
        group = np.concatenate([[0], np.cumsum(changed)])
        root = near_groups(group, prints[order].view(np.uint64), radius)
        rep = rep[order]
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(rep[root[linked]])], names=["a", "b"])

    return keyed.mapInArrow(compare, "a long, b long")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct fingerprints ``print`` with an id ``rep`` each.  A
    key held by more than ``KEY_ROWS`` fingerprints is cut into parts, and every
    two parts meet in a task of their own.
    """
    masks = _bit_pairs(max_bits)
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("print").bitwiseAND(m - (1 << 64) if m >> 63 else m)) for k, m in enumerate(masks)))
    keyed = prints.select("print", "rep", F.explode(keys).alias("key"))
    large = broadcast_if_small(materialize(
        keyed.groupBy("key").count().where(F.col("count") > KEY_ROWS)
        .select(F.col("key").alias("large"), F.ceil(F.col("count") / KEY_ROWS).cast("int").alias("n")),
        "simhash-large",
    ))
    own = F.pmod(F.xxhash64("rep"), F.col("n")).cast("int")
    parts = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1), lambda p: F.least(p, own) * F.col("n") + F.greatest(p, own)
    )
    split = keyed.join(large, F.col("key") == F.col("large"), "left").select(
        "key", "print", "rep",
        F.explode(F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(parts)).alias("part"),
    )
    return _links(split.repartition("key", "part"), max_bits)


def _components(each: DataFrame, max_bits: int) -> DataFrame:
    """``print``, ``root`` and ``component_id`` of each fingerprint in ``each``.

    ``root``, the smallest fingerprint of a component, tells components apart
    even where ids are missing or repeated; ``component_id`` is the smallest
    ``doc_id`` in it, null if it has none.
    """
    distinct = materialize(each.groupBy("print").agg(F.min("doc_id").alias("low")), "simhash-distinct")
    found = connected_components(near_links(distinct.select("print", F.col("print").alias("rep")), max_bits))
    rooted = distinct.join(found, F.col("print") == F.col("node"), "left")
    lowest = rooted.where("component is not null").groupBy("component").agg(F.min("low").alias("linked_low"))
    names = broadcast_if_small(materialize(
        lowest.join(distinct, F.col("component") == F.col("print"))
        .select(F.col("component").alias("named"), F.least("low", "linked_low").alias("name")),
        "simhash-names",
    ))
    root = F.coalesce("component", "print")
    return materialize(
        rooted.select("print", "low", root.alias("root")).join(names, F.col("root") == F.col("named"), "left")
        .select("print", "root", F.when(F.col("named").isNull(), F.col("low")).otherwise(F.col("name")).alias("component_id")),
        "simhash-components",
    )


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print`` (signed long) and ``component_id`` of each document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    a component is named by the smallest ``doc_id`` reachable over links, null if
    all are null.  Null and blank texts have fingerprint 0 and are linked like
    any other.
    """
    ready(docs.sparkSession)
    each = materialize(docs.select("doc_id", fingerprints(F.col("text"), width).alias("print")), "simhash-prints")
    return each.join(_components(each, max_bits), "print").select("doc_id", "print", "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of each component, with its smallest id, columns unchanged.

    Rows are numbered as they are written, so that of rows with one id, or
    without any, a single one is taken.
    """
    ready(docs.sparkSession)
    rows = materialize(
        docs.select(F.struct(*docs.columns).alias("doc"), fingerprints(F.col("text")).alias("print"), F.monotonically_increasing_id().alias("row")),
        "simhash-rows",
    )
    each = rows.select("doc.doc_id", "print", "row")
    first = (
        each.join(_components(each, MAX_BITS), "print")
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root")
        .agg(F.min(F.struct("print", "row")).alias("first"))
        .select("first.row")
    )
    return rows.join(first, "row", "left_semi").select("doc.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its near-duplicate component."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
