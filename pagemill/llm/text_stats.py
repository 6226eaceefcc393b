"""Text statistics as native column expressions, and labelled samples of them.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"

# Bits that hold a word's position beside its window's hash.
POSITION_BITS = 24


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text``, an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def _matches_neighbour(same: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    """Entries of a sorted array that equal the one before or after."""
    return lambda a: F.filter(a, lambda x, k: same(x, F.get(a, k - 1)) | same(x, F.get(a, k + 1)))


def _repeat_candidates(w: Column) -> Column:
    """Start positions of three-word windows that may occur twice.

    Sorts one long per window (hash above, position below), so equal windows
    become neighbours at the price of a primitive sort.
    """
    count = F.greatest(F.size(w) - 2, F.lit(0))
    low = (1 << POSITION_BITS) - 1
    packed = F.transform(
        F.slice(w, 1, count),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(~low).bitwiseOR(i.cast("long")),
    )
    high = lambda x: F.shiftright(x, POSITION_BITS)
    near = bind(F.sort_array(packed), _matches_neighbour(lambda x, y: high(x) == high(y)))
    return F.when(
        count <= low, F.transform(near, lambda x: x.bitwiseAND(low).cast("int"))
    ).otherwise(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))))


def n_repeat_words(w: Column) -> Column:
    """Words that lie in a three-word window found at least twice in ``w``."""
    windows = F.sort_array(
        F.transform(
            _repeat_candidates(w),
            lambda i: F.struct(F.get(w, i).alias("a"), F.get(w, i + 1).alias("b"), F.get(w, i + 2).alias("c"), i.alias("i")),
        )
    )
    equal = lambda x, y: (x.a == y.a) & (x.b == y.b) & (x.c == y.c)
    starts = F.sort_array(F.transform(bind(windows, _matches_neighbour(equal)), lambda x: x.i))
    # Consecutive windows overlap: each adds only the words its predecessor lacks.
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a.n + F.least(F.lit(3), i - a.last)).alias("n"), i.alias("last")),
        lambda a: a.n.cast("long"),
    )


def _count(text: Column, kept: str) -> Column:
    """Characters of ``text`` in the regex class ``[kept]``."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")


def text_stats(text: Column, repeats: bool = True) -> Column:
    """One struct of counts over a whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_echoes`` (words
    equal to the word before), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (such lines equal to an earlier one), ``n_upper``
    (upper-case letters), ``n_marks`` (``!`` and ``?``), ``n_digits`` and, with
    ``repeats``, ``n_repeat_words`` (see :func:`n_repeat_words`).  All are
    longs, and 0 for null or empty text.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    of_words = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_echoes"),
            *([n_repeat_words(w).alias("n_repeat_words")] if repeats else []),
        ),
    )
    of_lines = bind(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    rest = {
        "n_symbols": _count(text, SYMBOLS.replace("&", r"\&")),
        "n_upper": _count(text, r"\p{Lu}"),
        "n_marks": _count(text, "!?"),
        "n_digits": _count(text, "0-9"),
    }
    word_names = ["n_words", "word_chars", "n_echoes"] + ["n_repeat_words"] * repeats
    return bind(
        F.struct(of_words.alias("w"), of_lines.alias("l")),
        lambda s: F.struct(
            *(s.w[n].alias(n) for n in word_names),
            *(s.l[n].alias(n) for n in ("n_lines", "n_dup_lines")),
            *(c.alias(n) for n, c in rest.items()),
        ),
    )


def ratios(s: Column, repeats: bool = True) -> dict[str, Column]:
    """The length-free measures that quality models learn from, by name.

    Every measure is a double and 0 where its base is 0.
    """
    share = lambda part, whole: s[part] / F.greatest(s[whole], F.lit(1)).cast("double")
    found = {
        "symbol_share": share("n_symbols", "word_chars"),
        "upper_share": share("n_upper", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "echo_share": share("n_echoes", "n_words"),
        "word_length": share("word_chars", "n_words"),
        "line_words": share("n_words", "n_lines"),
    }
    return found | ({"repeat_share": share("n_repeat_words", "n_words")} if repeats else {})


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all learning: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents: ``text``, ``label`` (int).

    The labels with the smallest id hashes are taken, so reruns agree.  Labels
    of held-out documents, null labels and repeated labels are left out.  Only
    the bounded list of ids is broadcast; each text stays where it was read.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min(F.col(label)).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
