"""Input tables with declared schemas.

Every table is read with an explicit schema (never inferred) so that a change
in the files fails loudly instead of silently changing types.  Only the
columns a job selects are read: Parquet column pruning and filter pushdown
apply because the readers are plain ``spark.read`` scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "captures": _schema(
        ("page_id", L), ("site", S), ("url", S), ("status", I), ("timed_out", B),
        ("fetched_at", TS), ("html", S),
    ),
    "raw_responses": _schema(
        ("response_id", L), ("site", S), ("url", S), ("status", I), ("fetched_at", TS),
        ("content_type", S), ("body", T.BinaryType()),
    ),
    "listings": _schema(
        ("site", S), ("url", S), ("page_no", I), ("status", I), ("fetched_at", TS), ("body", S),
    ),
    "image_fetches": _schema(
        ("request_url", S), ("final_url", S), ("status", I), ("fetched_at", TS),
        ("content_type", S), ("body", T.BinaryType()),
    ),
    "known_titles": _schema(("target_table", S), ("title", S), ("stored_at", TS)),
    "site_profiles": _schema(
        ("site", S), ("host", S), ("target_table", S), ("layout", S), ("be_from", S),
        ("allowed_domains", ARR), ("title_meta", S), ("title_suffix", S), ("keywords_meta", S),
        ("keywords_placeholder", S), ("keywords_empty_fallback", B), ("description_metas", ARR),
        ("description_min", I), ("image_meta", S), ("image_reject", S), ("image_cut", S),
        ("image_mode", S), ("image_error_status", I), ("default_image", S), ("body_class", S),
        ("body_joiner", S), ("body_remove", ARR), ("break_sentences", B), ("author_meta", S),
        ("author_placeholder", S), ("house_author", S), ("time_meta", S), ("time_class", S),
        ("time_cut", I), ("time_fallback", S), ("category_mode", S), ("rule_set", S),
        ("category_fixed", S), ("category_default", S), ("min_content", I), ("max_depth", I),
        ("listing_template", S), ("listing_start", I), ("listing_stop", I),
        ("detail_template", S),
    ),
    "seeds": _schema(("site", S), ("url", S), ("depth", I)),
    "url_rules": _schema(
        ("site", S), ("rule_no", I), ("allow", S), ("deny", ARR), ("is_article", B), ("follow", B),
    ),
    "category_rules": _schema(
        ("rule_set", S), ("priority", I), ("label", S), ("terms", ARR), ("padded", B),
    ),
    "page_parts": _schema(
        ("site", S), ("part", S), ("choice", I), ("tag", S), ("class_name", S), ("inside", S), ("skip_ids", ARR),
    ),
    "stored_articles": _schema(
        ("article_id", L), ("target_table", S), ("title", S), ("content", S), ("stored_at", TS),
    ),
    "emoji_names": _schema(("emoji", S), ("name", S)),
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table from ``root`` with its declared schema.

    ``fmt`` is any Spark file source (``parquet``, ``json``, ``orc``, ...);
    the table lives at ``<root>/<name>.<fmt>`` (a file or a folder of files).
    Binary columns (image bodies) need a format that carries bytes.
    """
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(root, name, fmt))


class Tables:
    """The input tables of one run, all below ``root`` in one file format."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", **overrides: DataFrame):
        from pagemill.session import ready

        ready(spark)
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.overrides = overrides

    def with_table(self, **overrides: DataFrame) -> "Tables":
        """The same tables with some replaced (e.g. one micro-batch of captures)."""
        return Tables(self.spark, self.root, self.fmt, **{**self.overrides, **overrides})

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.__dict__.get("overrides", {}):
            return self.overrides[name]
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name, self.__dict__.get("fmt", "parquet"))
        raise AttributeError(name)
