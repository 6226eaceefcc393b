"""Quality classifier: a sparse logistic model over rules taken from trees.

Small regression trees are boosted on a labelled sample of text statistics.
Every path from a root to an inner node or leaf is one conjunctive rule.  A
lasso logistic fit keeps the few rules that matter and gives each a weight;
the result is one Spark column expression per text.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.tables import read_table
from pagemill.llm.text_stats import bind, held_out, labelled_sample, ratios, text_stats

# Labelled documents that a model is learned from, at most.
SAMPLE_ROWS = 8_000
# Scores from here on count as good text.
GOOD_FROM = 0.3

# (measure number, above, threshold)
Split = tuple[int, bool, float]


class Ensemble(NamedTuple):
    """Score = logistic(bias + the weights of the rules that hold)."""

    names: list[str]
    bias: float
    rules: list[tuple[tuple[Split, ...], float]]


def _best_split(x: np.ndarray, y: np.ndarray, min_leaf: int) -> tuple[int, float] | None:
    """The measure and threshold that lower the squared error of ``y`` the most."""
    best, found = 1e-9, None
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="stable")
        v, sums = x[order, j], np.cumsum(y[order])
        k = np.arange(min_leaf, len(y) - min_leaf + 1)
        k = k[v[k - 1] < v[np.minimum(k, len(v) - 1)]]
        if not len(k):
            continue
        gain = sums[k - 1] ** 2 / k + (sums[-1] - sums[k - 1]) ** 2 / (len(y) - k) - sums[-1] ** 2 / len(y)
        i = int(np.argmax(gain))
        if gain[i] > best:
            best, found = gain[i], (j, float((v[k[i] - 1] + v[k[i]]) / 2))
    return found


def _paths(
    x: np.ndarray, y: np.ndarray, rows: np.ndarray, fitted: np.ndarray, path: tuple[Split, ...], depth: int, min_leaf: int
) -> list[tuple[Split, ...]]:
    """Grow one tree on ``rows``; write its leaf means to ``fitted``; return its paths."""
    split = _best_split(x[rows], y[rows], min_leaf) if depth and len(rows) >= 2 * min_leaf else None
    found = [path] if path else []
    if split is None:
        fitted[rows] = y[rows].mean()
        return found
    j, at = split
    for above in (False, True):
        side = rows[(x[rows, j] > at) == above]
        found += _paths(x, y, side, fitted, (*path, (j, above, at)), depth - 1, min_leaf)
    return found


def _holds(rule: tuple[Split, ...], x: np.ndarray) -> np.ndarray:
    return reduce(and_, ((x[:, j] > at) == above for j, above, at in rule))


def _lasso(z: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[float, np.ndarray]:
    """L1-penalised logistic regression by accelerated proximal gradient steps."""
    n = len(y)
    full = np.hstack([np.ones((n, 1)), z])
    rate = 4 * n / max(np.linalg.norm(full, 2) ** 2, 1e-9)
    w = ahead = np.zeros(full.shape[1])
    t = 1.0
    for _ in range(steps):
        slope = full.T @ (1 / (1 + np.exp(-full @ ahead)) - y) / n
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + (before - 1) / t * (new - w), new
    return float(w[0]), w[1:]


def fit_ensemble(
    x: np.ndarray, good: np.ndarray, names: list[str], *, trees: int = 24, depth: int = 3,
    rate: float = 0.3, min_leaf: int = 10, penalty: float = 1e-3, steps: int = 2_000, seed: int = 7,
) -> Ensemble:
    """Learn the ensemble from measures ``x`` and 0/1 labels ``good``.

    Each tree sees half of the rows, so that the paths differ.  Rules that hold
    for the same rows count once.  Without both kinds of label the score is the
    (smoothed) share of good rows for every text.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(good)) < 2:
        return Ensemble(names, prior, [])
    rng, logit = np.random.default_rng(seed), np.full(len(good), prior)
    found: dict[bytes, tuple[Split, ...]] = {}
    for _ in range(trees):
        fitted = np.zeros(len(good))
        seen = np.sort(rng.permutation(len(good))[: max(len(good) // 2, 1)])
        error = good - 1 / (1 + np.exp(-logit))
        for path in _paths(x, error, seen, fitted, (), depth, min_leaf):
            held = _holds(path, x)
            if 0 < held.sum() < len(held):
                found.setdefault(np.packbits(held).tobytes(), path)
        logit = logit + 4 * rate * fitted
    rules = list(found.values())
    if not rules:
        return Ensemble(names, prior, [])
    bias, weights = _lasso(np.stack([_holds(r, x) for r in rules], 1).astype(float), good, penalty, steps)
    return Ensemble(names, bias, [(r, float(w)) for r, w in zip(rules, weights) if w])


def score_column(model: Ensemble, measures: dict[str, Column]) -> Column:
    """The model as one expression over named measures: a double from 0 to 1."""

    def holds(rule: tuple[Split, ...]) -> Column:
        sides = (
            measures[model.names[j]] > at if above else measures[model.names[j]] <= at
            for j, above, at in rule
        )
        return reduce(and_, sides)

    logit = reduce(add, (F.when(holds(r), w).otherwise(0.0) for r, w in model.rules), F.lit(model.bias))
    return 1 / (1 + F.exp(-logit))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Ensemble:
    """Learn from ``labels.quality``, held-out documents left aside.

    At most ``sample_rows`` labelled documents are read to the driver, as a row
    of measures each.
    """
    measures = lambda s: F.array(*ratios(s, repeats=False).values())
    rows = (
        labelled_sample(docs, labels, "quality", sample_rows)
        .select("label", bind(text_stats(F.col("text"), repeats=False), measures).alias("x"))
        .collect()
    )
    names = list(ratios(F.col("s"), repeats=False))
    x = np.array([r.x for r in rows]).reshape(len(rows), len(names))
    return fit_ensemble(x, np.array([float(r.label) for r in rows]), names)


def quality_score(text: Column, model: Ensemble) -> Column:
    """How likely ``text`` is good, from 0 to 1; null counts as an empty text."""
    return bind(
        text_stats(text, repeats=False),
        lambda s: bind(F.struct(*(c.alias(n) for n, c in ratios(s, repeats=False).items())),
                       lambda m: score_column(model, {n: m[n] for n in model.names})),
    )


def keep_good(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """The documents that score as good text, columns unchanged.

    The model learns from the labelled ones of ``examples``, ``docs`` unless
    given.  Where ``docs`` were filtered before, they hold few poor examples.
    """
    model = fit_quality(docs if examples is None else examples, labels)
    return docs.where(quality_score(docs["text"], model) >= GOOD_FROM)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and the class it gives."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
