"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering grows one conjunction of thresholds at a time on part of a
labelled sample, prunes it on the rest, removes the texts it covers and goes
on.  The ordered list becomes one conditional Spark expression, so filtering a
corpus needs a single pass over its text and no Python.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.text_stats import bind, labelled_sample, ratios, text_stats
from pagemill.llm.tables import read_table

# Labelled documents that a list is learned from, at most.
SAMPLE_ROWS = 8_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Test(NamedTuple):
    """``measure > threshold`` if ``above``, else ``measure <= threshold``."""

    measure: str
    above: bool
    threshold: float

    def column(self, measures: dict[str, Column]) -> Column:
        value = measures[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


Rule = list[Test]


def _holds(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    held = np.ones(len(x), bool)
    for t in rule:
        v = x[:, names.index(t.measure)]
        held &= v > t.threshold if t.above else v <= t.threshold
    return held


def _grow(x: np.ndarray, bad: np.ndarray, names: list[str], max_tests: int) -> Rule:
    """Add the test with the best information gain until only bad texts are left."""
    rule: Rule = []
    inside = np.ones(len(x), bool)
    while len(rule) < max_tests and (inside & ~bad).any():
        base = np.log2(bad[inside].mean())
        best, choice = 0.0, None
        for j, name in enumerate(names):
            v = x[inside, j]
            cuts = np.unique(np.quantile(v, np.linspace(0, 1, 65), method="lower"))
            order = np.argsort(v, kind="stable")
            upto = np.searchsorted(v[order], cuts, side="right")
            p = np.concatenate([[0], np.cumsum(bad[inside][order])])
            for above in (False, True):
                n = len(v) - upto if above else upto
                hits = p[-1] - p[upto] if above else p[upto]
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hits > 0, hits * (np.log2(hits / n) - base), 0.0)
                k = int(np.argmax(gain))
                if gain[k] > best + 1e-9:
                    # Halfway to the next value seen, so that close values fall on the right side.
                    after = v[order][min(upto[k], len(v) - 1)]
                    best, choice = gain[k], Test(name, above, float((cuts[k] + after) / 2))
        if choice is None:
            break
        rule.append(choice)
        inside &= _holds([choice], x, names)
    return rule


def learn_rules(
    x: np.ndarray, bad: np.ndarray, names: list[str], *, max_rules: int = 12, max_tests: int = 4,
    min_precision: float = 0.9, min_cover: int = 5, seed: int = 7,
) -> list[Rule]:
    """Ordered conjunctions that single out the rows marked ``bad``.

    Two thirds of the rows grow a rule; on the others its last tests are
    dropped while that doesn't worsen it.  Learning ends when a new rule covers
    fewer than ``min_cover`` bad rows or is right less often than
    ``min_precision``.  No rows, or rows of one kind only, give no rules.
    """
    grows = np.random.default_rng(seed).random(len(x)) < 2 / 3
    left, rules = np.ones(len(x), bool), []
    while len(rules) < max_rules and (left & grows & bad).any():
        rule = _grow(x[left & grows], bad[left & grows], names, max_tests)
        checks = left & ~grows

        def worth(r: Rule) -> float:
            held = _holds(r, x, names) & checks
            return (2 * bad[held].sum() - held.sum()) / max(held.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = _holds(rule, x, names) & left
        if not rule or bad[covered].sum() < min_cover or bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def rule_number(rules: list[Rule], measures: dict[str, Column]) -> Column:
    """The number (from 1) of the first rule that holds, 0 if none does."""
    found = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(reduce(and_, (t.column(measures) for t in rule)), F.lit(k)).otherwise(found)
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn a list that rejects documents labelled ``quality`` 0.

    At most ``sample_rows`` labelled documents are read to the driver, as a row
    of measures each.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    measured = sample.select(
        "label", bind(text_stats(F.col("text")), lambda s: F.array(*ratios(s).values())).alias("x")
    )
    rows = measured.collect()
    names = list(ratios(F.col("s")))
    if not rows:
        return []
    return learn_rules(np.array([r.x for r in rows]), np.array([r.label == 0 for r in rows]), names)


def verdict(text: Column, rules: list[Rule]) -> Column:
    """A struct of the text's counts, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word windows.  ``rule``: the learned rule that rejects the
    text, or 0.  ``kept``: neither.  Null and blank texts have no words and so
    fail the base rule.
    """

    def judge(s: Column) -> Column:
        base = (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEAT_PERCENT * s.n_words)
        rule = rule_number(rules, ratios(s))
        counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *(s[n].alias(n) for n in counts),
            base.alias("base_failed"), rule.alias("rule"), (~base & (rule == 0)).alias("kept"),
        )

    return bind(text_stats(text), judge)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the base rule and the learned list keep, columns unchanged."""
    return docs.where(verdict(docs["text"], fit_rules(docs, labels)).kept)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's statistics and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    rules = fit_rules(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", verdict(F.col("text"), rules).alias("v")).select("doc_id", "v.*")
