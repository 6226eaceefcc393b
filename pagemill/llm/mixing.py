"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed place on a hash line.  A source's budget becomes a
threshold on that line: sizes are summed by source and hash bucket, the bucket
in which the budget runs out is found and refined once, and documents below
the threshold are taken.  Nothing is sorted, and a larger budget always takes
a superset of what a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.tables import read_table
from pagemill.llm.text_stats import n_words
from pagemill.session import broadcast_if_small, materialize

WEIGHTS = (5, 2, 1)
# A document is taken so many times at most.
MAX_COPIES = 3
# Hash bits of a coarse bucket, and again of a fine one inside it.
BUCKET_BITS = 12


def _place(key: Column) -> Column:
    """Where a document lies on the hash line: a long of two buckets' bits."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - 2 * BUCKET_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    Sources in code point order, null last, have the weights in turn and share
    the total size by them.  No target exceeds ``max_copies`` times its
    source's size; what is over goes to the other sources by weight.  Only the
    table of sources, one row each, passes through the windows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights))
    capped = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_copies))
    everything = Window.partitionBy()
    # In the order in which sources reach their cap, the share a unit of weight
    # gets rises while capped sources leave and falls after that: its maximum
    # is the share at which all targets add up.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    unit = (F.sum("source_size").over(everything) - earlier("cap")) / (
        F.sum("weight").over(everything) - earlier("weight")
    )
    return (
        capped.withColumn("unit", unit)
        .withColumn("unit", F.max("unit").over(everything))
        .select("source", "source_size", F.least("cap", F.col("unit") * F.col("weight")).alias("target"))
    )


def _boundary(rows: DataFrame, budgets: DataFrame, bucket: Column) -> DataFrame:
    """For each source the bucket in which ``left`` runs out, and what is left there.

    Gives ``source``, ``bucket``, ``left`` and ``inside``, the bucket's size.
    """
    sums = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("inside"))
    upto = F.sum("inside").over(Window.partitionBy("source").orderBy("bucket"))
    return (
        sums.withColumn("upto", upto)
        .join(budgets.select(F.col("source").alias("s"), "left"), F.col("source").eqNullSafe(F.col("s")))
        .where(F.col("upto") > F.col("left"))
        .groupBy("source")
        .agg(F.min(F.struct("bucket", (F.col("left") - F.col("upto") + F.col("inside")).alias("left"), "inside")).alias("b"))
        .select("source", "b.*")
    )


def take_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Turn targets into what decides a document: ``full`` copies of each, and
    one more for those placed below ``threshold``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.  The sizes taken differ
    from a target by half of the finest bucket at the boundary at most: one
    document, unless a source has many millions.
    """
    size = F.greatest(F.col("source_size"), F.lit(1))
    budgets = materialize(
        targets.withColumn("full", F.floor(F.col("target") / size).cast("int")).withColumn(
            "left", F.col("target") - F.col("full") * F.col("source_size")
        ),
        "mix-budgets",
    )
    fine = 1 << BUCKET_BITS
    placed = sizes.withColumn("place", _place(F.col("doc_id")))
    coarse = materialize(_boundary(placed, budgets, F.floor(F.col("place") / fine)), "mix-boundary")
    at_boundary = placed.join(
        broadcast_if_small(coarse.select(F.col("source").alias("s"), "bucket")),
        F.col("source").eqNullSafe(F.col("s")) & (F.floor(F.col("place") / fine) == F.col("bucket")),
    ).select("source", "size", "place")
    last = _boundary(at_boundary, coarse, F.col("place"))
    threshold = F.col("bucket") + (2 * F.col("left") > F.col("inside")).cast("long")
    return materialize(
        budgets.join(
            last.select(F.col("source").alias("s"), threshold.alias("threshold")),
            F.col("source").eqNullSafe(F.col("s")), "left",
        ).select("source", "source_size", "target", "full", F.coalesce("threshold", F.lit(0)).alias("threshold")),
        "mix-thresholds",
    )


def with_copies(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``docs`` with one more column, the struct ``mix``: ``source_size``,
    ``target`` and ``copies``, how many times the mix takes the document."""
    rows = broadcast_if_small(thresholds.select(F.struct("*").alias("mix")))
    copies = F.col("mix.full") + (_place(docs["doc_id"]) < F.col("mix.threshold")).cast("int")
    return docs.join(rows, docs["source"].eqNullSafe(F.col("mix.source"))).withColumn(
        "mix", F.struct("mix.source_size", "mix.target", copies.alias("copies"))
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of each document, stored once.

    A null text has size 0.
    """
    return materialize(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "mix-sizes")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged."""
    sizes = document_sizes(docs)
    mixed = with_copies(docs, take_thresholds(sizes, source_targets(sizes)))
    again = mixed.withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))))
    return again.select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's target."""
    sizes = document_sizes(read_table(spark, folder, "documents"))
    mixed = with_copies(sizes, take_thresholds(sizes, source_targets(sizes)))
    return mixed.select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken")
    )
