"""Article fields from scanned nodes and site profiles.

Every rule here is a built-in column expression over the scan output and the
profile columns joined to each page, so one plan extracts all sites at once
and the work stays inside whole-stage codegen.  Missing is not empty: most
fallbacks fire only when a node is absent, so an empty meta stays ''.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import break_sentences, fallback_times, remove_newlines, strip_ws


def meta(name: Column) -> Column:
    """Content of the first meta whose name or property equals ``name``; null if absent."""
    return F.try_element_at(F.col("metas"), name)


def title_col() -> Column:
    tm = meta(F.col("title_meta"))
    cleaned = remove_newlines(tm)
    cleaned = F.when(
        F.col("title_suffix").isNotNull(), F.replace(cleaned, F.col("title_suffix"), F.lit(""))
    ).otherwise(cleaned)
    h1 = F.col("nodes.h1")
    return (
        F.when(tm.isNotNull(), cleaned)
        .when(h1.isNotNull(), strip_ws(h1))
        .otherwise(F.lit(""))
    )


def keywords_missing() -> Column:
    """The page names no keywords, so its title stands in for them."""
    k = meta(F.col("keywords_meta"))
    placeholder = F.coalesce(k == F.col("keywords_placeholder"), F.lit(False))
    return k.isNull() | placeholder | ((k == "") & F.col("keywords_empty_fallback"))


def keyword_col(title: Column) -> Column:
    from_title = F.replace(title, F.lit(" "), F.lit(","))
    return F.when(keywords_missing(), from_title).otherwise(meta(F.col("keywords_meta")))


def description_col(title: Column) -> Column:
    first = F.get(
        F.filter(F.col("description_metas"), lambda m: F.map_contains_key(F.col("metas"), m)), 0
    )
    d = remove_newlines(meta(first))
    return (
        F.when(first.isNull(), title)
        .when(F.length(d) >= F.coalesce(F.col("description_min"), F.lit(0)), d)
        .otherwise(title)
    )


def content_col(nodes: Column | None = None) -> Column:
    """The body text: ``nodes`` (the profile's body paragraphs unless given) joined and cleaned."""
    nodes = F.col("nodes.body_nodes") if nodes is None else nodes
    joined = F.call_function("array_join", nodes, F.coalesce("body_joiner", F.lit("")))
    removed = F.aggregate(
        F.coalesce(F.col("body_remove"), F.array().cast("array<string>")),
        joined,
        lambda acc, r: F.replace(acc, r, F.lit("")),
    )
    return F.when(F.col("break_sentences"), break_sentences(removed)).otherwise(removed)


def author_col() -> Column:
    m = meta(F.col("author_meta"))
    house = F.col("house_author")
    return (
        F.when(F.col("author_meta").isNull(), house)
        .when(m.isNull(), house)
        .when(F.col("author_placeholder").isNotNull() & (m == F.col("author_placeholder")), house)
        .otherwise(m)
    )


Cleanup = Callable[[Column], Column]


def extract_fields(scanned: DataFrame, run_ts: datetime, *cleanups: Mapping[str, Cleanup] | None) -> DataFrame:
    """Add title, keyword, description, img_src, content, author, release_time.

    ``scanned`` is the output of ``select_nodes`` joined to site profiles.
    Also adds ``crumbs`` (trimmed breadcrumb texts), ``content_len``,
    ``title_len`` and ``time_from_page`` (release time came from the page).

    Each of ``cleanups`` maps a field name to a ``Column -> Column`` function applied
    to the finished value, in order, before lengths, categories and the gate
    see it; a site-specific clean-up tests ``F.col("site")`` inside it, e.g.
    swapping a publisher's name for a house name in one site's bodies.
    """
    fb = fallback_times(run_ts)
    df = scanned.withColumn("title", title_col())
    df = df.withColumn("keyword", keyword_col(F.col("title")))
    df = df.withColumn("description", description_col(F.col("title")))

    cand = F.when(F.col("image_meta").isNotNull(), meta(F.col("image_meta"))).otherwise(
        F.col("nodes.body_img")
    )
    df = df.withColumn("_img_cand", cand)
    df = df.withColumn(
        "img_src",
        F.when(
            F.col("_img_cand").isNull()
            | F.coalesce(F.col("_img_cand").contains(F.col("image_reject")), F.lit(False)),
            F.lit(None).cast("string"),
        )
        .when(
            F.col("image_cut").isNotNull() & (F.expr("instr(_img_cand, image_cut)") > 0),
            F.expr("substring_index(_img_cand, image_cut, 1)"),
        )
        .otherwise(F.col("_img_cand")),
    ).drop("_img_cand")

    df = df.withColumn("content", content_col())
    df = df.withColumn("author", author_col())

    src = F.when(F.col("time_meta").isNotNull(), meta(F.col("time_meta"))).otherwise(
        F.when(F.col("time_class").isNotNull(), F.col("nodes.time_text"))
    )
    df = df.withColumn("_t_src", src)
    df = df.withColumn("_t_clean", strip_ws(remove_newlines(F.col("_t_src"))))
    df = df.withColumn(
        "_t_clean",
        F.when(F.col("time_cut").isNotNull(), F.expr("substring(_t_clean, 1, time_cut)")).otherwise(
            F.col("_t_clean")
        ),
    )
    use_fallback = F.col("_t_src").isNull() | (
        (F.col("time_fallback") == "yesterday") & (F.length(F.col("_t_clean")) < 8)
    )
    fallback = (
        F.when(F.col("time_fallback") == "yesterday", F.lit(fb["yesterday"]))
        .when(F.col("time_fallback") == "now_dash", F.lit(fb["now_dash"]))
        .when(F.col("time_fallback") == "now_dot", F.lit(fb["now_dot"]))
        .otherwise(F.lit(fb["empty"]))
    )
    df = df.withColumn("time_from_page", ~use_fallback)
    df = df.withColumn("release_time", F.when(use_fallback, fallback).otherwise(F.col("_t_clean")))
    df = df.drop("_t_src", "_t_clean")

    for changes in cleanups:
        for name, fn in (changes or {}).items():
            df = df.withColumn(name, fn(F.col(name)))

    df = df.withColumn("crumbs", F.transform(F.col("nodes.crumbs"), strip_ws))
    df = df.withColumn("content_len", F.length("content"))
    df = df.withColumn("title_len", F.length("title"))
    return df
