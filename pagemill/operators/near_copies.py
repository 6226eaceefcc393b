"""Articles whose bodies are near copies under different titles.

Bodies that are equal collapse to one first, so a notice stored under a thousand
titles costs one comparison.  The others are compared by their shingles, the
distinct strings of nine neighbouring characters: bodies that share most of them
agree on a few MinHash values, and so become neighbours when all are sorted by
those values.  Only sorted neighbours are compared, never all pairs of a group,
and the similarity of each pair reported is exact.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions.text import squeeze_ws
from pagemill.session import materialize

SHINGLE = 9
SIMILARITY = 0.8
# Two bodies with a similarity of 0.8 agree on all values of some band in 99 of 100 cases.
BANDS, BAND_VALUES = 12, 5
# Neighbours under other titles that a body is compared with in each sorted band.
NEIGHBOURS = 4
# Partners per body, likeliest first, whose similarity is worked out exactly.
CHECKED = 3

_MIX = np.random.default_rng(7).integers(1, 1 << 63, (BANDS * BAND_VALUES, 2), dtype=np.uint64) | np.uint64(1)


def minhash(text: str) -> np.ndarray:
    """The smallest hash of the text's shingles under each of 60 functions."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    width = min(SHINGLE, len(codes))
    hashes = np.zeros(len(codes) - width + 1, np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(codes) - width + 1 + k]
        hashes ^= hashes >> np.uint64(29)
    return np.array([((hashes * a + b) >> np.uint64(33)).min() for a, b in _MIX], np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def signature(texts: pd.Series) -> pd.Series:
    return texts.map(minhash)


def shingles(text: str) -> set[str]:
    return {text[k : k + SHINGLE] for k in range(max(len(text) - SHINGLE, 0) + 1)}


@F.pandas_udf(T.DoubleType())
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shared shingles divided by the distinct shingles of both texts."""
    pairs = ((shingles(x), shingles(y)) for x, y in zip(a, b))
    return pd.Series([len(x & y) / len(x | y) for x, y in pairs], dtype="float64")


def plain_text(body: Column) -> Column:
    """The text that bodies are compared by: lower case, white space squeezed."""
    return squeeze_ws(F.lower(body))


def _pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each row with the last few before it that share its key under another title.

    Rows come sorted by table, band and key.  ``low`` and ``high`` are the hashes
    of a body's smallest and largest title; they differ if it has several.
    """
    group, recent = None, OrderedDict()
    for batch in batches:
        columns = batch.to_pydict()
        found: list[tuple] = []
        for table, band, key, body, low, high in zip(*(columns[c] for c in ("target_table", "band", "key", "body", "low", "high"))):
            if group != (table, band, key):
                group, recent = (table, band, key), OrderedDict()
            # A body of several titles suits any other; it stands under a name of its own.
            title = low if low == high else body
            others = [b for t, b in recent.items() if t != title][-NEIGHBOURS:]
            found += [(table, min(body, b), max(body, b)) for b in others]
            recent[title] = body
            recent.move_to_end(title)
            if len(recent) > NEIGHBOURS + 1:
                recent.popitem(last=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], pa.string()) for k in range(3)], names=["target_table", "a", "b"]
        )


def _candidates(bodies: DataFrame) -> DataFrame:
    """Distinct pairs (target_table, a, b) of bodies that are neighbours in some band."""
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(F.slice("signature", k * BAND_VALUES + 1, BAND_VALUES))
    )
    keyed = bodies.withColumn("keys", keys).select(
        "target_table", "body", F.xxhash64("first.title").alias("low"), F.xxhash64("last.title").alias("high"),
        F.posexplode("keys").alias("band", "key"),
        # Bodies of one key are sorted by the next bands, so that the most alike come together.
        F.slice(F.concat("keys", "keys"), F.col("band") + 2, 3).alias("next"),
    )
    order = ["target_table", "band", "key", "next", "body"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _pair_neighbours, "target_table string, a string, b string"
    ).distinct()


def near_copies(articles: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(origin, article_id, target_table, near_origin, near_id, similarity).

    One row per article that has a near copy under another title in its target
    table; the copy named is one of them.  ``articles`` has ``origin``,
    ``article_id``, ``target_table``, ``title`` and ``content``; null and blank
    contents take no part.
    """
    texts = articles.withColumn("text", plain_text(F.col("content"))).where("text <> ''")
    texts = materialize(
        texts.select("origin", "article_id", "target_table", "title", "text", F.md5("text").alias("body"), signature("text").alias("signature")),
        "article-texts",
    )
    holder = F.struct("title", "origin", "article_id")
    bodies = materialize(
        texts.groupBy("target_table", "body").agg(
            F.min(holder).alias("first"), F.max(holder).alias("last"), F.first("signature").alias("signature")
        ),
        "article-bodies",
    )

    def side(name: str, *columns: str) -> DataFrame:
        return bodies.select("target_table", F.col("body").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns))

    # Pairs with the share of MinHash values that agree, then each body's likeliest.
    agree = F.aggregate(
        F.zip_with("a_signature", "b_signature", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same
    )
    pairs = (
        _candidates(bodies).join(side("a", "signature"), ["target_table", "a"]).join(side("b", "signature"), ["target_table", "b"])
        .select("target_table", "a", "b", agree.alias("agree"))
    )
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    likeliest = Window.partitionBy("target_table", "pair.a").orderBy(F.desc("agree"), "pair.b")
    chosen = (
        pairs.select("target_table", "agree", both_ways.alias("pair"))
        .withColumn("place", F.row_number().over(likeliest)).where(F.col("place") <= CHECKED)
        .select("target_table", F.least("pair.a", "pair.b").alias("a"), F.greatest("pair.a", "pair.b").alias("b")).distinct()
    )

    # Each body's text is read from the article that stands for it.
    own = bodies.select("target_table", "body", "first.origin", "first.article_id")
    text_of = texts.select("origin", "article_id", "text").join(own, ["origin", "article_id"])
    for name in ("a", "b"):
        chosen = chosen.join(
            text_of.select("target_table", F.col("body").alias(name), F.col("text").alias(f"{name}_text")), ["target_table", name]
        )
    alike = materialize(
        chosen.select("target_table", "a", "b", similarity("a_text", "b_text").alias("similarity")).where(F.col("similarity") >= least),
        "near-copies",
    )
    mutual = alike.select("target_table", F.col("a").alias("body"), F.col("b").alias("other"), "similarity").union(
        alike.select("target_table", "b", "a", "similarity")
    )
    partner = (
        mutual.join(side("other", "first", "last"), ["target_table", "other"])
        .groupBy("target_table", "body").agg(F.max(F.struct("similarity", "other_first", "other_last")).alias("near"))
    )

    # An article's copy is another holder of its own body, else a holder of the near one.
    differs = lambda who: F.when(F.col(f"{who}.title") != F.col("title"), F.col(who))
    same_body = F.coalesce(differs("first"), differs("last"))
    near_body = F.coalesce(differs("near.other_first"), differs("near.other_last"))
    found = (
        texts.select("origin", "article_id", "target_table", "title", "body")
        .join(bodies.drop("signature"), ["target_table", "body"]).join(partner, ["target_table", "body"], "left")
        .withColumn("copy", F.coalesce(same_body, near_body))
        .withColumn("similarity", F.when(same_body.isNotNull(), F.lit(1.0)).otherwise(F.col("near.similarity")))
    )
    return found.where("copy IS NOT NULL").select(
        "origin", "article_id", "target_table", F.col("copy.origin").alias("near_origin"),
        F.col("copy.article_id").alias("near_id"), "similarity",
    )
