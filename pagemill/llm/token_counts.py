"""Token counts with a whole-token shortcut.

A text is cut into words by the vocabulary's split pattern.  Which vocabulary
strings encode alone as one token is proved once, ahead; such words count as
one without being encoded, and only the others are merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagemill.llm.tables import read_table
from pagemill.llm.word_tokens import SPLIT, groups, memo

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 512
# Texts, and their characters, whose words are gathered before the unknown ones are encoded.
GROUP = 256
GROUP_CHARS = 8_000_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that encode, alone, as just their own token."""
    ids = range(tokenizer.get_vocab_size())
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    found = tokenizer.encode_batch(strings, add_special_tokens=False)
    cut = regex.compile(SPLIT).findall
    return [s for i, s, e in zip(ids, strings, found) if e.ids == [i] and cut(s) == [s]]


def _lengths(ids: np.ndarray, ends: np.ndarray) -> list[int]:
    """How many ids each word has."""
    return np.diff(ends, prepend=0).tolist()


def token_count(text: Column, definition: str) -> Column:
    """The number of tokens of a text, without added special tokens; 0 for null.

    ``definition`` is the JSON of a byte-level BPE tokenizer.  Strings of special
    tokens inside a text count as the library takes them by default.
    """
    whole = tuple(whole_tokens(Tokenizer.from_str(definition)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = memo(definition, _lengths, whole)
        for texts in batches:
            counts: list[int] = []
            texts = texts.tolist()
            for start, end in groups(texts, GROUP, GROUP_CHARS):
                cut = [known.words(t) for t in texts[start:end]]
                known.learn(cut)
                counts += [sum(map(known.__getitem__, w)) for w in cut]
            yield pd.Series(counts, dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's length in bytes and tokens, and whether it exceeds 512 tokens.

    ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR unless given.
    """
    docs = read_table(spark, folder, "documents")
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        n_tokens = token_count(F.col("text"), f.read())
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
