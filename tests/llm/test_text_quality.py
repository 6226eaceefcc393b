"""Text statistics, quality rules and the rule ensemble against brute force and held-out labels."""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagemill.llm import quality_rules, rule_ensemble
from pagemill.llm.tables import SCHEMAS
from pagemill.llm.text_stats import text_stats

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
# Made-up texts: null, blank, repeated windows that overlap, odd white space, one very long text.
ODD = [
    None, "", " \n\t ", "one", "a b c a b c a b c", "x y\x0bz\x0cx y z", "a b a b a b a b",
    "same line\nsame line\n\n\nsame line", "#a *b$ <&|>", "É È!?", "w " * 70_000, " ".join(map(str, range(5_000))),
]


def counted(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    inside = {j for i, w in enumerate(windows) if found[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
    }


def odd_documents(spark):
    return spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(ODD)], SCHEMAS["documents"])


def test_statistics_match_brute_force(spark):
    rows = odd_documents(spark).select("text", text_stats(F.col("text")).alias("s")).collect()
    for row in rows:
        expected = counted(row.text)
        assert {k: row.s[k] for k in expected} == expected


def test_rules_separate_measures():
    rng = np.random.default_rng(1)
    x = rng.random((600, 2))
    bad = (x[:, 0] > 0.7) | ((x[:, 0] < 0.2) & (x[:, 1] > 0.5))
    rules = quality_rules.learn_rules(x, bad, ["a", "b"])
    found = np.zeros(600, bool)
    for rule in rules:
        found |= quality_rules._holds(rule, x, ["a", "b"])
    assert (found == bad).mean() > 0.97


@pytest.mark.parametrize("fit", [quality_rules.fit_rules, rule_ensemble.fit_quality])
def test_no_labels_reject_nothing_learned(spark, fit):
    docs = odd_documents(spark)
    model = fit(docs, spark.createDataFrame([], SCHEMAS["labels"]))
    if fit is quality_rules.fit_rules:
        assert docs.select(quality_rules.verdict(F.col("text"), model).alias("v")).where("v.rule > 0").count() == 0
    else:
        assert {r[0] for r in docs.select(rule_ensemble.quality_score(F.col("text"), model)).collect()} == {0.5}


def test_rules_keep_good_documents(spark):
    found = quality_rules.document_rules(spark, FOLDER).toPandas().set_index("doc_id")
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet").toPandas().set_index("doc_id").join(found)
    judged = labels[~labels.base_failed]
    assert len(found) == 1000 and not found.kept[found.base_failed].any()
    assert (judged.kept == (judged.quality == 1)).mean() > 0.97


def test_ensemble_is_right_on_held_out_documents(spark):
    found = rule_ensemble.document_scores(spark, FOLDER).toPandas().set_index("doc_id")
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet").toPandas().set_index("doc_id").join(found)
    held = labels[labels.held_out]
    assert found.score.between(0, 1).all() and 0.1 < found.held_out.mean() < 0.3
    assert (held.predicted == held.quality).mean() > 0.95


def test_classifier_learns_from_documents_dropped_before(spark, scratch):
    # Made-up texts: every other one is mostly symbols and labelled as poor.
    texts = [f"$$ ## {i} ** || $$ ##" if i % 2 else f"plain words about subject number {i} and more" for i in range(400)]
    folder = f"{scratch}/quality-{uuid.uuid4().hex[:8]}"
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMAS["documents"])
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1 - i % 2, 0) for i in range(390)]
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(f"{folder}/labels.parquet")
    left = docs.where("doc_id % 2 = 0 or doc_id = 399")
    kept = corpus_pipeline.apply_quality_classifier(spark, left, folder)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 400, 2))


def test_filters_return_the_columns_they_get(spark):
    docs = odd_documents(spark).withColumn("n_words", F.lit("clash")).withColumn("v", F.lit(1))
    labels = spark.createDataFrame([], SCHEMAS["labels"])
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [11]
    assert rule_ensemble.keep_good(docs, labels).columns == docs.columns
    assert quality_rules.keep_good(docs.limit(0), labels).count() == 0
