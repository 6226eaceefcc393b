"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A text is cut into words by the vocabulary's split pattern.  Each word starts
as the ids of its bytes and is folded: the lowest-ranked pair of neighbours is
merged until no pair has a rank.  Ranks lie in constant hash tables inside the
plan, so encoding needs no join.  Distinct words that are
frequent in a sample of the corpus are folded once, ahead.  Folding a rare word
where it occurs takes several times as long as merging it in Python, so in a
table the rare words (about 7% in text like the sample) are merged there by the
same rule, equal ones once a batch.  The sample affects speed only.
"""

from __future__ import annotations

import base64
import heapq
import os
import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.tables import read_table
from pagemill.llm.text_stats import bind

# The split pattern of the rank files, with Unicode white space spelled out.
SPACE = r"\p{IsWhite_Space}"
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?![^{SPACE}])|{SPACE}+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Documents sampled for frequent words, and how many words are folded ahead.
SAMPLE_DOCUMENTS = 16_000
AHEAD_WORDS = 200_000
BUCKETS = 1 << 16
# Words of more bytes are merged in Python; they have this many characters at least.
LONG_WORD = 256
_MAY_BE_LONG = rf"[^{SPACE}]{{{LONG_WORD // 4}}}|{SPACE}{{{LONG_WORD // 4}}}"
NO_RANK = (1 << 31) - 1
# Stands beside the outer tokens of a word; no pair holds it.
END = 1 << 24


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pair_bucket(a, b):
    """The hash bucket of a pair of ids; for integers, arrays and columns alike."""
    return (a * 40_503 + b * 7) % BUCKETS


def _pair_key(a: Column, b: Column) -> Column:
    return F.shiftleft(a.cast("long"), 32) + b


def _buckets(bucket: np.ndarray, keys: pa.Array, values: pa.Array) -> pa.Array:
    """An array of ``BUCKETS`` small maps from keys to values."""
    order = pa.array(np.argsort(bucket, kind="stable"))
    ends = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=BUCKETS))]).astype(np.int32)
    return pa.MapArray.from_arrays(pa.array(ends), keys.take(order), values.take(order))


class Vocabulary:
    """The constant tables of one rank file, held in session variables.

    A variable's value becomes a literal of the plans that use it.  :meth:`close`
    drops the variables once those plans are made.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self.spark, self.ranks, self.names = spark, ranks, []
        pairs = [
            (ranks[token[:k]], ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        a, b, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tables = {
            "merges": self._constant(
                _buckets(_pair_bucket(a, b), pa.array((a << 32) + b), pa.array(merged, pa.int32())), "map<long,int>"
            ),
            "pieces": self._constant(pa.array(tokens, pa.binary()), "binary"),
            "bytes": self._constant(pa.array([ranks[bytes([k])] for k in range(256)], pa.int32()), "int"),
        }

    def _constant(self, values: pa.Array, kind: str) -> Column:
        name = f"bpe_{uuid.uuid4().hex[:12]}"
        whole = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        self.names.append(name)
        self.spark.sql(f"DECLARE VARIABLE {name} array<{kind}>")
        self.spark.sql(f"SET VARIABLE {name} = (SELECT v FROM {{row}})", row=self.spark.createDataFrame(pa.table({"v": whole})))
        return F.expr(name)

    def close(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TEMPORARY VARIABLE {name}")
        self.names.clear()

    def use(self, body: Callable[[Column], Column], **more: Column) -> Column:
        """``body`` of a struct that has the tables, and ``more`` columns."""
        return bind(F.struct(*(c.alias(n) for n, c in {**self.tables, **more}.items())), body)

    def fold_ahead(self, docs: DataFrame) -> None:
        """Fold the words most frequent in a sample of ``docs`` once."""
        chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
        sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
        counts = sample.select(F.explode(split_words(F.col("text"))).alias("word")).groupBy("word").count()
        counts = counts.where(F.octet_length("word") <= LONG_WORD)
        frequent = counts.orderBy(F.desc("count"), "word").limit(AHEAD_WORDS).repartition(64)
        rows = frequent.select(
            "word", _word_bucket(F.col("word")).alias("bucket"), self.use(lambda t: fold(F.col("word"), t)).alias("ids")
        ).toArrow().combine_chunks()
        if len(rows):
            bucket, word, ids = (rows[c].chunk(0) for c in ("bucket", "word", "ids"))
            self.tables["ahead"] = self._constant(_buckets(bucket.to_numpy(), word, ids), "map<string,array<int>>")


def _word_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS))


def split_words(text: Column) -> Column:
    """The words of a text by the vocabulary's pattern; joined they are the text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), F.lit(0))


def _entry(a: Column, b: Column, t: Column) -> Column:
    """A token ``a`` before ``b``: the rank of the merged pair above the id of ``a``.

    The rank of a pair is the id of the merged token, or ``NO_RANK``.
    """
    a = a.cast("long")
    rank = F.try_element_at(t.merges[_pair_bucket(a, b).cast("int")], _pair_key(a, b))
    return F.shiftleft(F.coalesce(rank, F.lit(NO_RANK)).cast("long"), 32) + a


def _rank_of(entry: Column) -> Column:
    return F.shiftright(entry, 32)


def _id_of(entry: Column) -> Column:
    return entry.bitwiseAND((1 << 32) - 1)


def _merge_first(s: Column, t: Column) -> Column:
    """Merge the first of the lowest-ranked pairs; only the ranks beside it change."""

    def merge(at: Column) -> Column:
        merged = _rank_of(s[at])
        return F.concat(
            F.slice(s, 1, at - 1),
            F.array(_entry(_id_of(s[at - 1]), merged, t), _entry(merged, _id_of(s[at + 2]), t)),
            F.slice(s, at + 3, F.size(s)),
        )

    def first(low: Column) -> Column:
        at = F.array_position(s, low).cast("int") - 1
        # The same token may arise from another split of its bytes just before.
        return bind(at, lambda k: F.when(_rank_of(s[k - 1]) == _rank_of(low), k - 1).otherwise(k))

    low = F.array_min(s)
    return F.when(low < NO_RANK << 32, bind(bind(low, first), merge)).otherwise(s)


def _entries(ids: Column, t: Column) -> Column:
    return F.transform(ids, lambda a, i: _entry(a, F.coalesce(F.get(ids, i + 1), F.lit(END)), t))


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word: the lowest-ranked pair of neighbours merges first, from the left."""
    size = len(word)
    # Where the token that starts at a byte ends, and where the one that ends there starts.
    end, start = list(range(1, size + 1)), list(range(-1, size))
    pairs: list[tuple[int, int, int, int]] = []

    def add(a: int, b: int) -> None:
        """Queue the tokens that start at ``a`` and ``b``."""
        if a >= 0 and b < size and (rank := ranks.get(word[a : end[b]])) is not None:
            heapq.heappush(pairs, (rank, a, b, end[b]))

    for a in range(size - 1):
        add(a, a + 1)
    while pairs:
        _, a, b, last = heapq.heappop(pairs)
        if end[a] == b and end[b] == last:  # neither has merged with another since
            end[a], end[b], start[last] = last, 0, a
            add(start[a], a)
            add(a, last)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


def merge_words(rows: pa.ListArray, ranks: dict[bytes, int]) -> pa.ListArray:
    """The token ids of each word in arrays of words; null for null.  Equal words are merged once."""
    coded = rows.values.dictionary_encode()
    ids = pa.array([merge_word(w.encode(), ranks) for w in coded.dictionary.to_pylist()], pa.list_(pa.int32()))
    return pa.ListArray.from_arrays(rows.offsets, ids.take(coded.indices))


def _long_words(text: Column, ranks: dict[bytes, int]) -> Column:
    """A map from the long words of a text to their ids; null for a text without any."""

    def merge(texts: pd.Series) -> pd.Series:
        return texts.map(lambda words: None if words is None else [merge_word(w.encode(), ranks) for w in words])

    long = F.array_distinct(F.filter(split_words(text), lambda w: F.octet_length(w) > LONG_WORD))
    long = F.when(text.rlike(_MAY_BE_LONG), long)
    return F.map_from_arrays(long, F.pandas_udf(merge, "array<array<int>>")(long))


def fold(word: Column, t: Column) -> Column:
    """The token ids of one word, from the ids of its bytes up."""
    size = F.octet_length(word)
    codes = F.transform(
        F.sequence(F.lit(1), size),
        lambda k: t.bytes[F.conv(F.hex(F.substring(word.cast("binary"), k, F.lit(1))), 16, 10).cast("int")],
    )
    # An id that merges with nothing stands at either end.
    start = bind(F.concat(F.array(F.lit(END)), codes, F.array(F.lit(END))), lambda ids: _entries(ids, t))
    steps = F.sequence(F.lit(2), F.greatest(size, F.lit(2)))
    inner = lambda s: F.transform(F.slice(s, 2, F.size(s) - 2), lambda x: _id_of(x).cast("int"))
    return F.aggregate(steps, start, lambda s, _: _merge_first(s, t), inner)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The token ids of a text, without special tokens; null counts as empty.

    Words not folded ahead are folded where they occur; for whole tables
    :func:`with_token_ids` is faster.
    """

    def ids(t: Column) -> Column:
        known = lambda w: F.try_element_at(t.ahead[_word_bucket(w)], w)
        each = lambda w: F.when(F.octet_length(w) > LONG_WORD, t.long[w]).otherwise(
            F.coalesce(known(w), fold(w, t)) if "ahead" in vocabulary.tables else fold(w, t)
        )
        return F.flatten(F.transform(split_words(text), each))

    return vocabulary.use(ids, long=_long_words(text, vocabulary.ranks))


def _look_up(text: Column, vocabulary: Vocabulary) -> Column:
    """The words of a text as two arrays: ``known`` ids, and the ``rest`` of the words; each is null where the other isn't."""

    def ids(t: Column) -> Column:
        return F.transform(t.words, lambda w: F.try_element_at(t.ahead[_word_bucket(w)], w))

    def parted(words: Column) -> Column:
        if "ahead" not in vocabulary.tables:
            return F.struct(F.transform(words, lambda w: F.lit(None).cast("array<int>")).alias("known"), words.alias("rest"))
        rest = lambda known: F.zip_with(words, known, lambda w, k: F.when(k.isNull(), w))
        return bind(vocabulary.use(ids, words=words), lambda known: F.struct(known.alias("known"), rest(known).alias("rest")))

    return bind(split_words(text), parted)


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the ids of ``text`` as ``token_ids``; a column of that name is replaced."""
    ranks = vocabulary.ranks

    @F.arrow_udf("array<array<int>>")
    def merge(rows: pa.Array) -> pa.Array:
        return merge_words(rows, ranks)

    words = F.col("token_ids")
    ids = F.zip_with(words["known"], merge(words["rest"]), lambda known, merged: F.coalesce(known, merged))
    return docs.withColumn("token_ids", _look_up(docs["text"], vocabulary)).withColumn("token_ids", F.flatten(ids))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for, as binary."""
    # Array elements join as strings only; the cast keeps bytes as they are.
    pieces = lambda t: F.transform(ids, lambda i: t.pieces[i].cast("string"))
    return F.array_join(vocabulary.use(pieces), "").cast("binary")


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with one more column, ``token_ids``; a column of that name is replaced."""
    vocabulary = Vocabulary(docs.sparkSession, read_ranks(rank_file))
    vocabulary.fold_ahead(docs)
    encoded = with_token_ids(docs, vocabulary)
    vocabulary.close()
    return encoded


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's token count and digests of its ids and of the decoded bytes.

    ``tokenizers`` is the folder of rank files, TOKENIZER_DIR unless given.
    """
    docs = read_table(spark, folder, "documents")
    vocabulary = Vocabulary(spark, read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)))
    vocabulary.fold_ahead(docs)

    def digests(ids: Column) -> Column:
        return F.struct(
            F.size(ids).cast("long").alias("n_tokens"),
            F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
            F.sha2(decode(ids, vocabulary), 256).alias("decoded_sha256"),
        )

    encoded = with_token_ids(docs.select("doc_id", "text"), vocabulary)
    encoded = encoded.select("doc_id", bind(F.col("token_ids"), digests).alias("d")).select("doc_id", "d.*")
    vocabulary.close()
    return encoded
