"""Category rules: ordered term rules over a body or a breadcrumb.

The first rule with a hit wins (rule order beats position in the text).  Terms
with a space on both sides are whole words or runs of words, so a body is cut at
its spaces once and its runs of words are looked up, however many terms there
are.  Only terms that may stand inside a word are searched for one by one.  Each
page gets the rules of its site's rule set as arrays and stays one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import let
from pagemill.session import broadcast_if_small

OWNER = "struct<priority:int,label:string>"


def rule_arrays(category_rules: DataFrame) -> DataFrame:
    """Per rule set its ``rules`` in order, and the lookup of their padded terms.

    A rule has ``priority``, ``label``, ``padded`` and ``needles``, what the text
    must contain, case-sensitively: the terms, with an ASCII space on both sides
    if padded.  ``phrases`` are the padded terms without those spaces, ``owners``
    the rule of each, both in order of priority; ``sizes`` are the numbers of
    words they have.  A rule whose terms are null has no needles.
    """
    terms = F.coalesce(F.array_distinct(F.array_compact("terms")), F.array().cast("array<string>"))
    needles = F.transform(terms, lambda term: F.when(F.col("padded"), F.concat(F.lit(" "), term, F.lit(" "))).otherwise(term))
    rules = category_rules.dropDuplicates(["rule_set", "priority"]).select(
        "rule_set", F.struct("priority", "label", "padded", needles.alias("needles")).alias("rule")
    )
    ordered = rules.groupBy("rule_set").agg(F.array_sort(F.collect_list("rule")).alias("rules"))
    owned = F.flatten(F.transform(
        F.filter("rules", lambda rule: rule["padded"]),
        lambda rule: F.transform(rule["needles"], lambda needle: F.struct(
            F.substring(needle, F.lit(2), F.length(needle) - 2).alias("phrase"),
            F.struct(rule["priority"].alias("priority"), rule["label"].alias("label")).alias("owner"),
        )),
    ))
    return ordered.withColumn("_owned", owned).select(
        "rule_set", "rules", F.col("_owned.phrase").alias("phrases"), F.col("_owned.owner").alias("owners"),
        F.array_distinct(F.transform("_owned.phrase", lambda p: F.size(F.split(p, " ")))).alias("sizes"),
    )


def _word_runs(text: Column) -> Column:
    """All runs of as many words as some phrase has, with a space on either side in ``text``."""
    def runs(words: Column) -> Column:
        of_size = lambda n: F.transform(
            F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")
        )
        none = F.array().cast("array<string>")
        return F.flatten(F.transform(
            "sizes", lambda n: F.when(n == 1, words).when(F.size(words) >= n, of_size(n)).otherwise(none)
        ))

    # The first and the last piece lack a space on one side.
    return let(F.split(text, " "), lambda w: let(F.slice(w, 2, F.greatest(F.size(w) - 2, F.lit(0))), runs))


def first_hit(text: Column) -> Column:
    """(priority, label) of the first rule with a needle in ``text``; null if none.

    Reads the columns of :func:`rule_arrays` joined to the page.
    """
    found = F.array_intersect(_word_runs(text), F.col("phrases"))
    # Phrases are in order of priority, so the first position belongs to the first rule.
    first = F.array_min(F.transform(found, lambda phrase: F.array_position(F.col("phrases"), phrase)))
    by_phrase = F.get("owners", first.cast("int") - 1)
    by_search = F.aggregate(
        F.filter("rules", lambda rule: ~rule["padded"]),
        F.lit(None).cast(OWNER),
        lambda hit, rule: F.coalesce(
            hit,
            F.when(
                F.exists(rule["needles"], lambda needle: F.contains(text, needle)),
                F.struct(rule["priority"].alias("priority"), rule["label"].alias("label")),
            ),
        ),
    )
    return F.array_min(F.array_compact(F.array(by_phrase, by_search)))


def category_input(content: Column, crumbs: Column, mode: Column) -> Column:
    """The text the site's rules read: body, second crumb, or the joined trail."""
    return (
        F.when(mode == "body_rules", content)
        .when(mode == "breadcrumb_first", F.coalesce(F.get(crumbs, 1), F.lit("")))
        .when(mode == "breadcrumb_trail", F.coalesce(F.array_join(crumbs, "/"), F.lit("")))
    )


def with_category(pages: DataFrame, category_rules: DataFrame) -> DataFrame:
    """Add ``category`` by each site's category mode.

    Needs ``content``, ``crumbs`` and the profile columns ``category_mode``,
    ``rule_set``, ``category_fixed`` and ``category_default``.
    """
    text = category_input(F.col("content"), F.col("crumbs"), F.col("category_mode"))
    pages = pages.withColumn("_text", text).join(
        broadcast_if_small(rule_arrays(category_rules)), "rule_set", "left"
    )
    label = first_hit(F.col("_text"))["label"]
    return pages.withColumn(
        "category",
        F.when(F.col("category_mode") == "fixed", F.coalesce(F.col("category_fixed"), F.lit("")))
        .otherwise(F.coalesce(label, F.col("category_default"), F.lit(""))),
    ).drop("_text", "rules", "phrases", "owners", "sizes")
