"""Connected components of a table of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.session import materialize


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest id around that node.

    ``links`` has ``a`` > ``b``.  With ``both_ways`` the larger neighbours of
    each node move to its minimum, else its smaller ones and itself do.
    """
    around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    smallest = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    low = F.least("low", "node")
    moved = around.join(smallest, F.col("a") == F.col("node"))
    if both_ways:
        return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), low.alias("b")).distinct()
    neighbours = moved.where(F.col("b") != low).select(F.col("b").alias("a"), low.alias("b"))
    return neighbours.union(smallest.select(F.col("node").alias("a"), low.alias("b"))).distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component``, the smallest id reachable from it.

    ``links`` has two columns of ids.  Only nodes with a smaller one in their
    component are listed.  Each round lets all links of a node move to the
    smallest id around it, which makes stars of any graph in a few rounds
    (logarithmic in its size); each round is written, so none is redone when an
    executor is lost.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now, state = materialize(pairs.distinct(), "links"), None
    for _ in range(max_rounds):
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        now = materialize(_to_smallest(_to_smallest(now, True), False), "links")
    raise RuntimeError(f"components not settled after {max_rounds} rounds")
