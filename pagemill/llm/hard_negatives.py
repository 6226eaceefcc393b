"""Hard negatives: rows of another label that score almost as high as a positive.

Anchors meet all other rows in blocks of bounded size.  What a block may add to
the result, its best positives and then its best negatives below each positive,
becomes a row under the key (anchor, descending score, id).  The shuffle sorts by
that key, so a task reads each anchor's rows in order of score: a positive opens a
window, and the negatives that follow go to every window still open.  No anchor's
rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.llm.pivot_search import whole_vector
from pagemill.session import materialize

POSITIVES = 5
NEGATIVES = 5
# Least score of a negative, in hundredths of the positive's.
LEAST = 80
# Rows and anchors that meet in one task.
BLOCK_ROWS = 8_000
BLOCK_ANCHORS = 1_000


def _scores(anchors: pd.Series, others: pd.Series) -> np.ndarray:
    """Exact inner products of whole vectors, a row per anchor; short ones are filled up with zeros."""
    width = max(*map(len, anchors), *map(len, others), 1)
    sides = []
    for vectors in (anchors, others):
        side = np.zeros((len(vectors), width), np.int64)
        for row, v in zip(side, vectors):
            row[: len(v)] = v
        sides.append(side)
    a, b = sides
    fa, fb = a.astype(float), b.astype(float)
    # Doubles multiply faster, and exactly while no sum can reach 2^53.
    exact = np.sqrt((fa * fa).sum(1).max() * (fb * fb).sum(1).max()) < 2**52
    return (fa @ fb.T).astype(np.int64) if exact else a @ b.T


def _first(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(score) > k:
        least = np.partition(score, len(score) - k)[len(score) - k]
        some = np.flatnonzero(score >= least)
        return some[np.lexsort((ids[some], -score[some]))[:k]]
    return np.lexsort((ids, -score))


def _in_blocks(rows: DataFrame, anchors: DataFrame, pick: Callable[[np.ndarray, object, object, pd.DataFrame], Iterator[int]]) -> DataFrame:
    """``anchor_id``, ``id``, ``score`` of the rows that ``pick`` takes for an anchor in a block.

    ``pick`` gets the block's scores with the anchor, the anchor, and the rows.
    """
    down = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    across = max(1, -(-rows.count() // BLOCK_ROWS))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        is_anchor = block.opened.notna()
        some, others = block[is_anchor], block[~is_anchor]
        found: list[tuple[int, int, int]] = []
        if len(some) and len(others):
            ids = others.vec_id.to_numpy()
            for anchor, score in zip(some.itertuples(), _scores(some.vector, others.vector)):
                found += [(anchor.vec_id, ids[k], score[k]) for k in pick(score, anchor, others)]
        return pd.DataFrame(found, columns=["anchor_id", "id", "score"]).astype("int64")

    def spread(side: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(names[0])
        return side.select("vec_id", "label", "vector", "opened", place, F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]))

    none = F.lit(None).cast("array<long>")
    blocks = spread(rows.withColumn("opened", none), across, down, ("across", "down")).unionByName(
        spread(anchors, down, across, ("down", "across"))
    )
    return blocks.groupBy("down", "across").applyInPandas(compare, "anchor_id long, id long, score long")


def _windows(negatives: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows sorted by anchor and descending score into negatives of each positive."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_ = None, []
        for batch in batches:
            found: list[tuple] = []
            for anchor, score, positive, id_ in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, open_ = anchor, []
                if positive:
                    open_.append([id_, score, 0])
                    continue
                # A window closes when it is full or scores have fallen too far.
                open_ = [w for w in open_ if w[2] < negatives and least * w[1] <= 100 * score <= 100 * w[1]]
                for window in open_:
                    window[2] += 1
                    found.append((anchor, window[0], window[2], id_, window[1], score))
            columns = [pa.array([f[k] for f in found], pa.int32() if n == "rank" else pa.int64()) for k, n in enumerate(names)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return stream


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; scores are inner
    products of whole numbers (see :func:`whole_vector`), ties go to smaller ids.
    An anchor's positives are its best rows of the same label; a positive's
    negatives the best rows of other labels that score at most as high, and
    ``least`` hundredths of it at least.  Rows without an id, a label or a vector
    of finite numbers take no part; of rows with one id a single one does.
    """
    usable = vectors.select("vec_id", "label", whole_vector(F.col("embedding")).alias("vector")).dropna()
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = materialize(one.select("vec_id", "row.label", "row.vector"), "negatives-vectors")
    anchors = rows.where(is_anchor)

    def same_label(score: np.ndarray, anchor, others: pd.DataFrame) -> Iterator[int]:
        at = np.flatnonzero((others.label.to_numpy() == anchor.label) & (others.vec_id.to_numpy() != anchor.vec_id))
        return at[_first(score[at], others.vec_id.to_numpy()[at], positives)]

    def below_a_positive(score: np.ndarray, anchor, others: pd.DataFrame) -> Iterator[int]:
        ids, other_label = others.vec_id.to_numpy(), others.label.to_numpy() != anchor.label
        taken: set[int] = set()
        for opened in set(anchor.opened):
            at = np.flatnonzero(other_label & (100 * score <= 100 * opened) & (100 * score >= least * opened))
            taken.update(at[_first(score[at], ids[at], negatives)].tolist())
        return taken

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    start = anchors.withColumn("opened", F.array().cast("array<long>"))
    best = _in_blocks(rows, start, same_label).withColumn("rank", F.row_number().over(order))
    chosen = materialize(best.where(F.col("rank") <= positives).drop("rank"), "positives")
    opened = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("opened"))
    close = _in_blocks(rows, anchors.join(opened, "vec_id"), below_a_positive)

    keyed = chosen.withColumn("positive", F.lit(True)).union(close.withColumn("positive", F.lit(False)))
    ordered = keyed.select("anchor_id", "score", "positive", "id").repartition("anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), F.desc("positive"), "id"
    )
    return ordered.mapInArrow(
        _windows(negatives, least),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
