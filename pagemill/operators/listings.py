"""JSON listing pages: page URLs from templates, detail URLs from listed ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Listing bodies look like ``{"list": [{"id": ...}, ...]}``.  They are parsed
# as Variant values so that each entry is judged on its own: an entry that is
# not an object, or whose id is missing, null, a boolean, an object or an
# array, is skipped without invalidating the rest of the list.  Numeric ids are
# put in quotes before parsing, which would turn 12.50 into 12.5.
_NUMERIC_ID = r'(?<!\\)("id"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
_ID_TYPES = r"^(STRING|BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"


def listing_items(body: Column) -> Column:
    """``array<struct<id: string>>`` of the listed entries, null when the body
    is missing, is not JSON or has no ``list`` array.  Entries whose id is not
    a JSON number or string have a null id but keep their position."""
    as_written = F.regexp_replace(body, _NUMERIC_ID, '$1"$2"')
    entries = F.try_variant_get(F.try_parse_json(as_written), "$.list", "array<variant>")

    def entry(e: Column) -> Column:
        raw = F.try_variant_get(e, "$.id", "variant")
        ok = F.coalesce(F.schema_of_variant(raw).rlike(_ID_TYPES), F.lit(False))
        return F.struct(F.when(ok, F.try_variant_get(e, "$.id", "string")).alias("id"))

    return F.transform(entries, entry)


def paginate_urls(site_profiles: DataFrame) -> DataFrame:
    """One row per page number in each listing site's half-open range."""
    sites = site_profiles.where(
        F.col("listing_template").isNotNull()
        & F.col("listing_start").isNotNull()
        & F.col("listing_stop").isNotNull()
        & (F.col("listing_stop") > F.col("listing_start"))
    )
    pages = sites.select(
        "site", "listing_template",
        F.explode(F.sequence(F.col("listing_start"), F.col("listing_stop") - 1)).alias("page_no"),
    )
    return pages.select(
        "site",
        F.col("page_no").cast("int").alias("page_no"),
        F.replace(F.col("listing_template"), F.lit("{page}"), F.col("page_no").cast("string")).alias("url"),
    )


def parsed_listings(listings: DataFrame) -> DataFrame:
    """Listings with ``items`` = the parsed ``list`` array (null when unusable)."""
    usable_status = F.coalesce(F.col("status") < 400, F.lit(False))
    return listings.withColumn("items", F.when(usable_status, listing_items(F.col("body"))))


def expand_listing(listings: DataFrame, site_profiles: DataFrame, in_range_only: bool = False) -> DataFrame:
    """One detail URL per listed id of each usable listing row (repeats kept)."""
    prof = site_profiles.select("site", "detail_template", "listing_start", "listing_stop")
    df = parsed_listings(listings).join(prof, "site")
    if in_range_only:
        df = df.where(
            (F.col("page_no") >= F.col("listing_start")) & (F.col("page_no") < F.col("listing_stop"))
        )
    items = df.select(
        "site", F.col("url").alias("listing_url"), "detail_template",
        F.posexplode(F.col("items")).alias("pos", "item"),
    )
    items = items.where(F.col("item").isNotNull() & F.col("item.id").isNotNull())
    return items.select(
        "site", "listing_url", F.col("pos").cast("int"), F.col("item.id").alias("id"),
        F.replace(F.col("detail_template"), F.lit("{id}"), F.col("item.id")).alias("url"),
    )


def listing_health(listings: DataFrame, site_profiles: DataFrame) -> DataFrame:
    prof = site_profiles.select("site", "listing_start", "listing_stop")
    df = parsed_listings(listings)
    df = df.withColumn("_usable", F.col("items").isNotNull())
    df = df.withColumn(
        "_urls",
        F.when(
            F.col("_usable"),
            F.size(F.filter(F.col("items"), lambda x: x.isNotNull() & x.getField("id").isNotNull())),
        ).otherwise(0),
    )
    agg = df.groupBy("site", "page_no").agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("_usable")).alias("usable"),
        F.sum("_urls").cast("bigint").alias("urls"),
    )
    return agg.join(prof, "site", "left").select(
        "site", "page_no", "fetches", "usable", "urls",
        F.coalesce(
            (F.col("page_no") >= F.col("listing_start")) & (F.col("page_no") < F.col("listing_stop")),
            F.lit(False),
        ).alias("in_range"),
    )


def empty_listing_pages(listings: DataFrame, site_profiles: DataFrame) -> DataFrame:
    """Listing fetches in range that gave no detail URL, with their status."""
    prof = site_profiles.select("site", "listing_start", "listing_stop")
    df = parsed_listings(listings).join(prof, "site").where(
        (F.col("page_no") >= F.col("listing_start")) & (F.col("page_no") < F.col("listing_stop"))
    )
    n = F.coalesce(
        F.size(F.filter(F.col("items"), lambda x: x.isNotNull() & x.getField("id").isNotNull())), F.lit(0)
    )
    return df.where(n <= 0).select("site", "page_no", "url", "status", "fetched_at")
