"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes from both sides, across words, digits and
punctuation, and labels every position; a document's probabilities are the mean
over all its positions.  Long texts are read in stretches that start and end
some bytes outside the positions they label.  The network is trained in numpy
by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.tables import read_table
from pagemill.llm.text_stats import held_out
from pagemill.llm.word_tokens import groups

UNKNOWN = "und"
# What the network is trained on: documents of each language, and characters of one, at most.
SAMPLE_DOCUMENTS = 150
SAMPLE_CHARS = 20_000
UNITS = 10
# Bytes that a stretch labels, and bytes it reads before and after them.
SPAN = 512
CONTEXT = 32
# Stretches are filled up with zero bytes to a multiple of this, so that many are read at once.
STEP = 64
# Stretches read at once; texts, and their characters, labelled together.
ROWS = 512
GROUP = 4096
GROUP_CHARS = 8_000_000
# Bytes of the stretches in training: single words to sentences.
TRAINED = (8, 16, 32, 64)


class Network(NamedTuple):
    """Weights: for each direction the gates' input by byte and by state, then the labels'."""

    languages: list[str]
    by_byte: np.ndarray  # 2 x 256 x 3 units
    by_state: np.ndarray  # 2 x units x 3 units
    out: np.ndarray  # (2 units + 1) x languages

    def read(self, data: np.ndarray, side: int, steps: list | None = None) -> np.ndarray:
        """States after each byte of equally long rows, positions first.

        What each step computed is added to ``steps``.
        """
        n, rows = self.by_state.shape[1], np.ascontiguousarray(data.T)
        h = np.zeros((len(data), n), self.by_state.dtype)
        states = np.empty((*rows.shape, n), h.dtype)
        for t in range(len(rows)) if side == 0 else reversed(range(len(rows))):
            x, a = self.by_byte[side].take(rows[t], 0), h @ self.by_state[side]
            gates = x[:, : 2 * n]
            gates += a[:, : 2 * n]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            z, r = gates[:, :n], gates[:, n:]
            new = r * a[:, 2 * n :]
            new += x[:, 2 * n :]
            np.tanh(new, out=new)
            if steps is not None:
                steps.append((t, h, z, r, a[:, 2 * n :], new))
            h = h - new
            h *= z
            h += new
            states[t] = h
        return states

    def label(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Language probabilities at each position, languages first."""
        n = forward.shape[-1]
        p = self.out[:n].T @ forward.reshape(-1, n).T
        p += self.out[n:-1].T @ backward.reshape(-1, n).T
        p += self.out[-1][:, None]
        p -= p.max(0)
        np.exp(p, out=p)
        p /= p.sum(0)
        return p.reshape(-1, *forward.shape[:-1])


def _slopes(net: Network, data: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions of a batch of rows."""
    n, steps = net.by_state.shape[1], ([], [])
    states = [net.read(data, s, steps[s]) for s in (0, 1)]
    error = net.label(*states)
    error[truth, :, np.arange(len(data))] -= 1
    error /= data.size
    flat = error.reshape(len(error), -1)
    by_out = np.vstack([*((flat @ s.reshape(-1, n)).T for s in states), flat.sum(1)])
    into = (flat.T @ net.out[:-1].T).reshape(*error.shape[1:], 2 * n)
    by_byte, by_state = np.zeros_like(net.by_byte), np.zeros_like(net.by_state)
    for s in (0, 1):
        back = np.zeros((len(data), n), error.dtype)
        for t, h, z, r, a, new in reversed(steps[s]):
            back = back + into[t, :, s * n : (s + 1) * n]
            d_new = back * (1 - z) * (1 - new * new)
            d_z, d_r = back * (h - new) * z * (1 - z), d_new * a * r * (1 - r)
            np.add.at(by_byte[s], data[:, t], np.concatenate([d_z, d_r, d_new], 1))
            d_a = np.concatenate([d_z, d_r, d_new * r], 1)
            by_state[s] += h.T @ d_a
            back = back * z + d_a @ net.by_state[s].T
    return [by_byte, by_state, by_out]


def train(
    texts: Iterable[str], labels: Iterable[str], *, units: int = UNITS, steps: int = 600, batch: int = 192,
    rate: float = 0.01, seed: int = 7,
) -> Network:
    """Train on words and longer stretches of labelled texts, every language equally often (Adam, seeded)."""
    rng = np.random.default_rng(seed)
    found: dict[str, list[bytes]] = {}
    for text, label in zip(texts, labels):
        if has_letter(text):
            found.setdefault(label, []).append(text.lower().encode())
    languages = sorted(found)
    shape = lambda *s: rng.normal(0, 0.3, s).astype(np.float32)
    net = Network(languages, shape(2, 256, 3 * units), shape(2, units, 3 * units), shape(2 * units + 1, len(languages)))
    if len(languages) < 2:
        return net
    # Zero bytes keep the texts apart, as they follow a text's end in a stretch.
    data = [np.frombuffer(b"".join(t + bytes(STEP) for t in found[k]) + bytes(max(TRAINED)), np.uint8) for k in languages]
    begins = [np.flatnonzero(d[: -max(TRAINED)] <= ord(" ")) + 1 for d in data]
    weights = list(net[1:])
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        size, truth = rng.choice(TRAINED), rng.integers(0, len(languages), batch)
        rows = np.stack([data[k][at : at + size] for k in truth for at in (rng.choice(begins[k]),)])
        if step % 2:  # first words alone
            rows[np.cumsum(rows <= ord(" "), 1) > 0] = 0
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, _slopes(net, rows, truth), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def label_texts(net: Network, texts: list[str | None]) -> np.ndarray:
    """Mean probabilities over all positions of each text; zeros for a text without a letter."""
    # Per width: the bytes to read, whose they are, and which positions to label.
    stretches: dict[int, list[tuple[bytes, int, int, int]]] = {}
    for i, text in enumerate(texts):
        data = text.lower().encode() if has_letter(text) else b""
        for at in range(0, len(data), SPAN):
            start = max(0, at - CONTEXT)
            row = data[start : at + SPAN + CONTEXT]
            width = -(-len(row) // STEP) * STEP
            stretches.setdefault(width, []).append((row.ljust(width, b"\0"), i, at - start, min(at + SPAN, len(data)) - start))
    sums, sizes = np.zeros((len(texts), len(net.languages))), np.zeros(len(texts))
    for width, rows in stretches.items():
        for k in range(0, len(rows), ROWS):
            read, owner, start, end = zip(*rows[k : k + ROWS])
            data = np.frombuffer(b"".join(read), np.uint8).reshape(-1, width)
            p = net.label(*(net.read(data, s) for s in (0, 1)))
            place = np.arange(width)[:, None]
            p *= (place >= start) & (place < end)
            np.add.at(sums, list(owner), p.sum(1).T)
            np.add.at(sizes, list(owner), np.subtract(end, start))
    return sums / np.maximum(sizes, 1)[:, None]


def identify(text: Column, net: Network) -> Column:
    """A struct of ``lang_pred`` and ``score``, the mean probability of that language.

    Null texts, texts without a letter and a network without languages give
    ``und`` with score 0.
    """
    if not net.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    names, weights = np.array([*net.languages, UNKNOWN], object), pickle.dumps(net)

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = pickle.loads(weights)
        for texts in batches:
            texts = texts.tolist()
            p = [label_texts(known, texts[a:b]) for a, b in groups(texts, GROUP, GROUP_CHARS)]
            p = np.concatenate([*p, np.zeros((0, len(names) - 1))])
            score = np.minimum(p.max(1), 1.0)
            yield pd.DataFrame({"lang_pred": names[np.where(score > 0, p.argmax(1), -1)], "score": score})

    return label(text)


def fit_language(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Network:
    """Train on at most ``sample_documents`` documents a language, none of them held out.

    Of a longer document, ``SAMPLE_CHARS`` characters from a place that its id decides are read.
    """
    chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "lang").withColumn("n", F.row_number().over(chance))
        .where(F.col("n") <= sample_documents).select("doc_id")
    )
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    passage = F.substring("text", start, SAMPLE_CHARS).alias("text")
    rows = docs.select("doc_id", passage, "lang").join(F.broadcast(chosen), "doc_id", "left_semi").orderBy("doc_id").collect()
    return train([r.text for r in rows], [r.lang for r in rows])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language and the probability it is given."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), fit_language(docs)).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")
