"""Exact top-k search by inner product with pivot-table elimination.

Distances of all candidates to many pivots are tabled first.  By the triangle
inequality they bound every candidate's distance to a query from below, and so
its inner product from above.  Candidates are evaluated in the order of that
bound until no later one can enter the top k.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.tables import read_table
from pagemill.session import materialize

TOP = 5
PIVOTS = 32
# Candidates and queries that one task compares.
CANDIDATE_ROWS = 8_000
QUERY_ROWS = 2_000
# Candidates evaluated before the bound is checked for the first time; doubled each time.
FIRST_LOOK = 64


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_of(query: np.ndarray, own: int, x: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` (id, score) pairs with the highest inner product, ties to smaller ids.

    ``bounds`` has an upper bound of each row's score; the row whose id is
    ``own`` takes no part.
    """
    order = np.argsort(-bounds, kind="stable")
    found_ids, found = np.empty(0, np.int64), np.empty(0, np.int64)
    at, look = 0, FIRST_LOOK
    while at < len(order) and (len(found) < k or bounds[order[at]] >= found[-1]):
        some = order[at : at + look]
        found_ids = np.concatenate([found_ids, ids[some]])
        found = np.concatenate([found, (x[some] @ query).astype(np.int64)])
        keep = np.lexsort((found_ids, -found))
        keep = keep[found_ids[keep] != own][:k]
        found_ids, found = found_ids[keep], found[keep]
        at, look = at + look, 2 * look
    return list(zip(found_ids.tolist(), found.tolist()))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(rows, vectors):
        row[: len(v)] = v
    return rows


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances, a row per pivot."""
    squares = (x * x).sum(1) + (pivots * pivots).sum(1)[:, None] - 2 * (pivots @ x.T)
    return np.sqrt(np.maximum(squares, 0))


def search_block(block: pd.DataFrame, pivots: list[list[int]], k: int) -> pd.DataFrame:
    """The top ``k`` among a block's candidates for each of its queries."""
    width = max([*map(len, block.vector), *map(len, pivots)])
    is_query = block.is_query.to_numpy()
    x, q = (_matrix(block.vector[side], width) for side in (~is_query, is_query))
    ids, query_ids = (block.vec_id.to_numpy()[side] for side in (~is_query, is_query))
    found: list[tuple[int, int, int]] = []
    if len(x) and len(q):
        p, fx, fq = _matrix(pd.Series(pivots), width).astype(float), x.astype(float), q.astype(float)
        table, to_pivots = _distances(fx, p), _distances(fq, p)
        norms, query_norms = (fx * fx).sum(1), (fq * fq).sum(1)
        # Doubles multiply faster, and exactly while sums stay below 2^53.
        exact = np.sqrt(norms.max() * query_norms.max()) * width < 2**53
        x, q = (fx, fq) if exact else (x, q)
        for i, own in enumerate(query_ids.tolist()):
            near = np.abs(table - to_pivots[:, i : i + 1]).max(0)
            bounds = (norms + query_norms[i] - near * near) / 2
            found += [(own, *b) for b in best_of(q[i], own, x, ids, bounds + 1 + 1e-9 * np.abs(bounds), k)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP, pivots: int = PIVOTS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's best rows but itself.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); ``is_query``
    picks the queries.  Rows with a null vector take no part, a repeated id
    counts once, and vectors that are too short are filled up with zeros.
    Queries and candidates are cut into blocks of bounded size, and every two
    blocks meet in one task.
    """
    rows = materialize(
        vectors.where(F.col("vector").isNotNull()).groupBy("vec_id").agg(F.min("vector").alias("vector")), "search-vectors"
    )
    chosen = [r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()]
    queries = rows.where(is_query)
    # Blocks along either side of the grid in which queries and candidates meet.
    down, across = max(1, -(-queries.count() // QUERY_ROWS)), max(1, -(-rows.count() // CANDIDATE_ROWS))

    def spread(side: DataFrame, query: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(down if query else across)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit((across if query else down) - 1)))
        cut = side.withColumn("own", own).withColumn("other", other)
        return cut.select(
            (F.col("own") if query else F.col("other")).alias("row"), (F.col("other") if query else F.col("own")).alias("column"),
            "vec_id", "vector", F.lit(query).alias("is_query"),
        )

    blocks = spread(rows, False).union(spread(queries, True)).groupBy("row", "column")
    found = blocks.applyInPandas(lambda block: search_block(block, chosen, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole_vector(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
