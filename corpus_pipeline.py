"""Prepares a training corpus from ``documents``: filter, deduplicate, mix, tokenize.

``run(spark, folder)`` reads ``documents`` and ``labels`` from ``folder`` and
returns the token ids of the corpus.  Each stage is a function of (spark,
documents, folder); what it returns is written as Parquet, and the next stage
reads that, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pagemill.llm import byte_bpe, mixing, quality_rules, rule_ensemble, simhash
from pagemill.llm.tables import read_table
from pagemill.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return quality_rules.keep_good(docs, read_table(spark, folder, "labels"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the rule ensemble, learned from all documents, scores as poor."""
    return rule_ensemble.keep_good(docs, read_table(spark, folder, "labels"), read_table(spark, folder, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace texts by token ids; a document taken twice has two rows."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return byte_bpe.encode_documents(docs, ranks).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokenized corpus made from ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
