"""Bodies and bylines from a site's own page elements, tried in order.

Some sites keep the article body in one container on most pages and in another
on the rest, or print the byline in the text instead of a meta tag.  The table
``page_parts`` lists such elements per site; the page scan reads them all at
once, and the first choice that gives something is taken by column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import strip_ws
from pagemill.operators.fields import Cleanup, content_col


def with_site_parts(pages: DataFrame, page_parts: DataFrame) -> DataFrame:
    """Add ``parts``: the site's page parts by kind and choice; null for a site without any."""
    part = F.struct("part", "choice", "tag", "class_name", "inside", "skip_ids")
    parts = (
        page_parts.dropDuplicates(["site", "part", "choice"])
        .groupBy("site").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    )
    return pages.join(parts, "site", "left")


def containers(parts: Column) -> Column:
    """What the page scan needs to know of each part."""
    return F.transform(parts, lambda p: F.struct(p["tag"], p["class_name"], p["inside"], p["skip_ids"]))


def _tried(kind: str) -> Column:
    """(choice, nodes) of the site's parts of one kind, in order; null for a site without parts."""
    found = F.zip_with(
        "parts", "nodes.parts", lambda p, nodes: F.struct(p["part"].alias("part"), p["choice"].alias("choice"), nodes.alias("nodes"))
    )
    return F.filter(found, lambda p: p["part"] == kind)


def with_choices(scanned: DataFrame) -> DataFrame:
    """Add ``body_choice`` and ``part_body``, ``byline`` for :data:`PART_FIELDS`.

    ``scanned`` has ``parts`` and their text nodes.  The body is that of the
    first choice whose cleaned text isn't empty; white space alone counts as
    text.  The byline is the first text node of the first choice that has one.
    """
    bodies = F.transform(
        _tried("body"), lambda p: F.struct(p["choice"].alias("choice"), content_col(p["nodes"]).alias("content"))
    )
    body = F.get(F.filter(bodies, lambda b: b["content"] != ""), 0)
    byline = F.get(F.filter(F.transform(_tried("author"), lambda p: F.get(p["nodes"], 0)), lambda n: n.isNotNull()), 0)
    with_body = scanned.withColumn("_body", body)
    return with_body.select(
        *scanned.columns,
        F.col("_body.choice").alias("body_choice"), F.col("_body.content").alias("part_body"), strip_ws(byline).alias("byline"),
    )


def _part_body(content: Column) -> Column:
    return F.when(F.size(_tried("body")) > 0, F.coalesce("part_body", F.lit(""))).otherwise(content)


def _part_author(author: Column) -> Column:
    """The byline, or the house name where it is missing or a placeholder."""
    named = F.when(~F.col("byline").eqNullSafe(F.col("author_placeholder")), F.col("byline"))
    return F.when(F.size(_tried("author")) > 0, F.coalesce(named, "house_author")).otherwise(author)


# Fields that page parts replace; a site without parts of a kind keeps its own value.
PART_FIELDS: dict[str, Cleanup] = {"content": _part_body, "author": _part_author}
