"""Listing-site jobs: page URLs, detail URLs, listing health and the listing run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill import session as sess
from pagemill.operators import listings as ls
from pagemill.plans import ingest as ing
from pagemill.sources import sinks
from pagemill.sources.tables import Tables


PAGINATE_URLS_SQL = """
SELECT p.site, CAST(n AS INTEGER) AS page_no, replace(p.listing_template, '{page}', CAST(n AS VARCHAR)) AS url
FROM site_profiles p, range(p.listing_start, p.listing_stop) AS r(n)
WHERE p.listing_template IS NOT NULL
"""


def paginate_urls(spark: SparkSession, root: str) -> DataFrame:
    return ls.paginate_urls(Tables(spark, root).site_profiles)


def expand_listing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ls.expand_listing(t.listings, t.site_profiles)


def listing_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ls.listing_health(t.listings, t.site_profiles)


def orphan_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    named = ls.expand_listing(t.listings, t.site_profiles)
    mentions = named.groupBy("site", "url").agg(F.count("*").alias("mentions"))
    captured = t.captures.select("site", "url").distinct()
    return mentions.join(captured, ["site", "url"], "left_anti")


def listing_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The article flow for listing-driven sites.

    Detail URLs come from in-range listing pages; their captured pages go
    through extraction, the gate, the stored-title check and first-arrival
    dedup (against every site of the same target table).  Listing pages that
    gave no URL are written as a report, and inserted rows are appended in
    the plain layout.
    """
    t = Tables(spark, root)
    out = out_dir or sess.new_run_dir(spark, "listing")
    ls.empty_listing_pages(t.listings, t.site_profiles).write.mode("overwrite").parquet(f"{out}/empty_listings")
    listing_sites = t.site_profiles.where(F.col("listing_template").isNotNull()).select("site", "target_table")
    # Only sites that share a target table with a listing site can take a title from it.
    rivals = t.site_profiles.join(listing_sites.select("target_table"), "target_table", "left_semi")
    fields = sess.materialize(ing.candidate_fields(t.with_table(site_profiles=rivals)), "candidates")
    outc = ing.outcomes(fields, ing.read_history(t.known_titles))
    ins = ing.inserted_articles(outc).join(listing_sites, "site", "left_semi")
    rows = ing.with_thumbid(fields.join(ins.select("page_id"), "page_id"), ing.image_sources(t, fields))
    sinks.append_new(ing.to_plain_rows(rows), f"{out}/plain", ["target_table", "title"], "target_table")
    back = spark.read.schema("page_id long").parquet(f"{out}/plain")
    return ins.join(back, "page_id", "left_semi").select("page_id", "site", "target_table", "title", "url")
