"""Sharding by proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source.  Ordered by
fractional rank, every stretch of the corpus holds each source in its overall
share, so cutting that order into equal pieces gives shards that match the
mixture and differ in length by one row at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.tables import read_table
from pagemill.session import broadcast_if_small, materialize

SHARDS = 16
SEED = 42
# Rows that one window sorts, on average.
BUCKET_ROWS = 10_000


def _ranked(rows: DataFrame, name: str, place: Column, buckets: int, by_source: bool, ties: list[str]) -> DataFrame:
    """Add ``name``, the rank from 0 by ``place`` (0 to 1), within sources or over all rows.

    Places are spread evenly, so equal stretches of them hold about equally many
    rows.  Each stretch is ranked in a window of its own and starts where the
    counts of the earlier ones end: no source, however large, is sorted at once.
    """
    strata = ["source"] if by_source else []
    cut = rows.withColumn("place", place).withColumn("bucket", F.floor(F.col("place") * buckets))
    counts = cut.groupBy(*strata, "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*strata).orderBy("bucket")) - F.col("n")
    starts = broadcast_if_small(
        materialize(counts.select(*(F.col(c).alias(f"of_{c}") for c in strata), F.col("bucket").alias("of_bucket"), before.alias("start")), "shard-starts")
    )
    same = F.col("bucket") == F.col("of_bucket")
    if by_source:
        same &= F.col("source").eqNullSafe(F.col("of_source"))
    nth = F.row_number().over(Window.partitionBy(*strata, "bucket").orderBy("place", *ties))
    return cut.withColumn("nth", nth).join(starts, same).withColumn(name, F.col("start") + F.col("nth") - 1).select(
        *rows.columns, name
    )


def assign_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot``, the place in the shard, both from 0.

    ``rows`` has ``doc_id`` and ``source`` (null is a source of its own) and
    should be narrow: it is shuffled and written twice.  Equal rows may swap
    places; all else depends on the ids, the sources and the seed alone.
    """
    total = rows.count()
    buckets = max(1, -(-total // BUCKET_ROWS))
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / float(1 << 53)
    ranked = materialize(_ranked(rows, "rank", shuffled, buckets, True, ["doc_id"]), "shard-ranks")
    sizes = broadcast_if_small(ranked.groupBy(F.col("source").alias("s")).agg(F.count("*").alias("rows")))
    fraction = ranked.join(sizes, F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "fraction", (F.col("rank") + 0.5) / F.col("rows")
    ).drop("s", "rows", "rank")
    placed = _ranked(fraction, "at", F.col("fraction"), buckets, False, ["source", "doc_id"])
    shard = F.floor(F.col("at") * shards / F.lit(total))
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("at") - F.ceil(F.col("shard").cast("long") * total / F.lit(shards))
    ).drop("fraction", "at")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` to one folder ``shard=N`` per shard, rows in slot order in each file.

    Rows are numbered as they are first written, and placed by that number: ids
    may be missing or repeated.
    """
    rows = materialize(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "shard-docs")
    placed = materialize(
        assign_shards(rows.select("doc.doc_id", "doc.source", "row"), shards).select("row", "shard", "slot"), "shard-places"
    )
    rows.join(placed, "row").select("doc.*", "shard", "slot").repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard among 16 and its slot there, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(materialize(rows, "shard-rows")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
