"""Spelling variants: the words of a vocabulary that are one edit apart.

Two words one edit apart share their first or their last half, so each word is
dealt to a group for either half, and only words of a group are compared.  There
the differing parts lie sorted.  Parts with a common prefix lie together, and one
banded row of the edit matrix serves all of them: a scan keeps a row for each
query and range of parts, extends it by one letter as the range splits, and skips
a range as soon as its shared prefix is more than one edit away.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.session import broadcast_if_small, materialize

SHORTEST = 7
FEWEST = 2
# A word is a variant of a near one that is this many times as frequent.
TIMES = 10

# Words a task counts before it passes them on, and words it compares at a time.
COUNTED_WORDS = 500_000
SCANNED_ROWS = 30_000
QUERY_ROWS = 4_000
# Larger groups are cut into parts, and every two parts meet in a task of their own.
GROUP_ROWS = 50_000

_RUNS = re.compile(rf"[A-Za-zÀ-ÿ]{{{SHORTEST},}}")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def word_uses(text: str | None) -> Counter:
    """Uses of each word of a text: runs of at least ``SHORTEST`` Latin letters, A-Z in lower case."""
    uses: Counter = Counter()
    for run, n in Counter(_RUNS.findall(text or "")).items():
        uses[run.translate(_LOWER)] += n
    return uses


def vocabulary(docs: DataFrame, fewest: int = FEWEST) -> DataFrame:
    """``word`` and ``n``, its uses in all texts, of words used ``fewest`` times or more.

    Only ``text`` of ``docs`` is read; a null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for word, uses in word_uses(text.as_py()).items():
                    totals[word] = totals.get(word, 0) + uses
                if len(totals) > COUNTED_WORDS:
                    yield counted()
                    totals.clear()
        yield counted()

    partial = docs.select("text").mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


class SortedStrings:
    """Strings sorted within groups, as ranges that share a prefix.

    ``codes`` has the letters of each string, filled up with zeros.  Range ``k`` of
    a level starts at row ``first[k]`` and goes on with ``letter[k]``; its longer
    prefixes are the ``children[k]`` ranges of the next level from
    ``first_child[k]`` on.
    """

    def __init__(self, group: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
        self.codes, self.lengths = codes, lengths
        self.letters = np.pad(codes, ((0, 0), (2, 2)))
        same = np.concatenate([[False], group[1:] == group[:-1]])
        starts = ~same
        self.root = np.cumsum(starts) - 1
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for depth in range(codes.shape[1]):
            same[1:] &= codes[1:, depth] == codes[:-1, depth]
            first = np.flatnonzero(~same)
            first = first[lengths[first] > depth]  # strings that end here have no next letter
            children = np.bincount(np.cumsum(starts)[first] - 1, minlength=int(starts.sum()))
            self.levels.append((first, codes[first, depth], children, np.cumsum(children) - children))
            starts = np.zeros(len(codes), bool)
            starts[first] = True

    def one_edit_from(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``query`` and another of its group whose strings are one edit apart."""
        lengths, letters, found = self.lengths, self.letters, []
        # Each state is a query and a range, with the distances of the shared prefix, d letters
        # long, to the query's first d - 1, d and d + 1 letters.
        node = self.root[query]
        before, equal, after = (np.full(len(query), k, np.int8) for k in (2, 0, 1))
        for depth, (first, letter_of, children, first_child) in enumerate(self.levels):
            count = children[node]
            of = np.repeat(np.arange(len(query)), count)
            node = np.arange(len(of)) - np.repeat(np.cumsum(count) - count - first_child[node], count)
            query, letter = query[of], letter_of[node]
            before, old, after = before[of], equal[of], after[of]
            before = np.minimum(old + 1, before + (letters[query, depth + 1] != letter))
            equal = np.minimum(np.minimum(after, before) + 1, old + (letters[query, depth + 2] != letter))
            after = np.minimum(equal + 1, after + (letters[query, depth + 3] != letter))
            near = np.flatnonzero(np.minimum(np.minimum(before, equal), after) <= 1)
            query, node, before, equal, after = (x[near] for x in (query, node, before, equal, after))
            # A string that ends with this letter is the first of its range.
            row, rest = first[node], lengths[query] - depth - 1
            distance = np.select([rest == -1, rest == 0, rest == 1], [before, equal, after], 2)
            hit = (lengths[row] == depth + 1) & (distance == 1)
            found.append((query[hit], row[hit]))
        a, b = (np.concatenate(side) for side in zip(*found))
        return a, b


def _codes(strings: pa.Array, width: int) -> np.ndarray:
    """The letters of each string, a row each, filled up with zeros."""
    filled = "".join(s.ljust(width, "\0") for s in strings.to_pylist())
    return np.frombuffer(filled.encode("utf-32-le"), "<u4").reshape(-1, width)


def near_words(rows: pa.Table) -> pa.Table:
    """``word``, ``n_near`` and its most frequent near word, of whole groups of one ``kind``."""
    kind = rows["kind"][0].as_py()
    size, by_end = kind // 2, kind % 2 == 1
    key, pair, own, n, crossing = (rows[c].to_numpy() for c in ("key", "pair", "own", "n", "crossing"))
    rest, word = rows["rest"].combine_chunks(), rows["word"].combine_chunks()
    lengths = pc.utf8_length(rest).to_numpy()
    longer = pc.utf8_length(word).to_numpy() > size
    group = np.concatenate([[0], np.cumsum((np.diff(key) != 0) | (np.diff(pair) != 0))])
    strings = SortedStrings(group, _codes(rest, int(lengths.max())), lengths)
    found = []
    for at in range(0, len(rows), QUERY_ROWS):
        a, b = strings.one_edit_from(np.arange(at, min(at + QUERY_ROWS, len(rows))))
        # A pair counts in one group: of the shorter word's length, of the first half if both are
        # shared, and of the two parts that hold its words.
        keep = ~(longer[a] & longer[b]) & (~crossing[a] | (own[a] != own[b]))
        if by_end:
            keep &= (strings.codes[a, : size // 2] != strings.codes[b, : size // 2]).any(1)
        found.append((a[keep], b[keep]))
    a, b = (np.concatenate(side) for side in zip(*found))
    place = np.empty(len(rows), np.int64)
    place[pc.sort_indices(word).to_numpy()] = np.arange(len(rows))
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    return pa.table({
        "word": word.take(pa.array(a[first])), "n_near": np.diff(np.append(first, len(a))),
        "near": word.take(pa.array(b[first])), "near_n": n[b[first]],
    })


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each group; groups come sorted and one after another."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if len(held) > SCANNED_ROWS:
            kind, key, pair = (held[c].to_numpy() for c in ("kind", "key", "pair"))
            open_from = int(np.flatnonzero((kind != kind[-1]) | (key != key[-1]) | (pair != pair[-1])).max(initial=-1)) + 1
            yield from _compare(held.slice(0, open_from))
            held = held.slice(open_from)
    if held is not None:
        yield from _compare(held)


def _compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    if len(rows):
        ends = np.append(np.flatnonzero(np.diff(rows["kind"].to_numpy())) + 1, len(rows))
        for start, end in zip(np.append(0, ends), ends):
            yield from near_words(rows.slice(start, end - start)).to_batches()


def near_counts(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` and ``near``, the most frequent near word (``n``, ``word``).

    ``words`` has distinct ``word`` and ``n``; near words differ by one letter
    inserted, deleted or replaced.  Of equally frequent ones the smallest counts.
    """
    length = F.length("word")

    def half(shorter: Column, by_end: bool) -> Column:
        """The word in a group of pairs whose shorter word has ``shorter`` letters."""
        first = F.floor(shorter / 2).cast("int")
        shared = F.substring("word", length - (shorter - first) + 1, shorter - first) if by_end else F.substring("word", F.lit(1), first)
        rest = F.substring("word", F.lit(1), length - (shorter - first)) if by_end else F.substring("word", first + 1, length)
        kind = 2 * shorter + int(by_end)
        return F.struct(kind.alias("kind"), F.xxhash64(shared, kind).alias("key"), rest.alias("rest"))

    halves = F.array(*(half(length - longer, by_end) for longer in (0, 1) for by_end in (False, True)))
    dealt = words.where(length > 1).select("word", "n", F.explode(halves).alias("h")).select("word", "n", "h.*")
    large = broadcast_if_small(materialize(
        dealt.groupBy("key").count().where(F.col("count") > GROUP_ROWS)
        .select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")),
        "spelling-large",
    ))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(
        (F.least(p, F.col("own")) * F.col("parts") + F.greatest(p, F.col("own"))).alias("pair"), (p != F.col("own")).alias("crossing")
    ))
    split = dealt.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
    split = split.select("kind", "key", "own", "rest", "word", "n", F.explode(pairs).alias("p")).select("*", "p.*").drop("p")
    order = ["kind", "key", "pair", "rest"]
    found = split.repartition("key", "pair").sortWithinPartitions(*order).mapInArrow(
        _scan, "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best").isNotNull(), F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word"))).alias("near"),
    )


def variants(docs: DataFrame, times: int = TIMES) -> DataFrame:
    """The words of all texts of ``docs`` and the usual spellings they may stand for.

    ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` of each word.  A word's form is its most frequent near word if that is ``times`` as frequent,
    else null.  Its root is the last word reached by following forms.
    """
    counted = materialize(near_counts(materialize(vocabulary(docs), "vocabulary")), "near-words")
    is_form = F.col("near.n") >= times * F.col("n")
    steps = materialize(counted.where(is_form).select("word", F.col("near.word").alias("root")), "spelling-forms")
    # Each form is ``times`` as frequent as the last, so ways are short; every round doubles the steps taken.
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = steps.join(further, "root", "left")
        if moved.where("further IS NOT NULL").isEmpty():
            break
        steps = materialize(moved.select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    form = lambda field: F.when(is_form, F.col(f"near.{field}"))
    return counted.join(steps, "word", "left").select(
        "word", form("word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", form("n").alias("form_n")
    )
