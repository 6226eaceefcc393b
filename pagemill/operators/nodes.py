"""select_nodes: one HTML scan per page, in Arrow batches.

The scan is the only Python step of article extraction.  It runs as a
``pandas_udf`` so pages travel to the Python worker in Arrow batches, and it
is marked non-deterministic so the optimizer never duplicates it into several
projections or pushes filters through it: every page is scanned exactly once
per plan.  Selectors that differ by site (body class, time class) are columns,
so one plan serves every site profile.
"""

from __future__ import annotations

import json
from collections import OrderedDict

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions.html import PagePart, page_hrefs, resolve_links, scan_page

_ARR = T.ArrayType(T.StringType())
NODES_TYPE = T.StructType(
    [
        T.StructField("meta_keys", _ARR),
        T.StructField("meta_values", _ARR),
        T.StructField("h1", T.StringType()),
        T.StructField("body_nodes", _ARR),
        T.StructField("body_img", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("crumbs", _ARR),
        T.StructField("links", _ARR),
    ]
)
# The same with the text nodes of each of a site's page parts.
NODES_AND_PARTS_TYPE = T.StructType([*NODES_TYPE.fields, T.StructField("parts", T.ArrayType(_ARR))])

# Pages can be large (hundreds of paragraphs); keep Arrow batches small enough
# that a batch of pages plus its scan output fits comfortably in a worker.
ARROW_BATCH_ROWS = 256


# A page seen again by the same Python worker (same body, url and selectors,
# as with repeated captures) reuses its scan: a page copied a huge number of
# times is parsed about once per worker rather than once per copy.  The key is
# the content itself, so a hit can only ever return this page's own nodes.
RECENT_SCANS = 256
_recent: OrderedDict = OrderedDict()


def _scan_one(h: str | None, u: str | None, bc: str | None, tc: str | None, parts: str | None) -> dict:
    r = scan_page(h, bc, tc, [PagePart(**p) for p in json.loads(parts or "[]")])
    r["links"] = resolve_links(u, r.pop("hrefs"))
    return r


def _scan_rows(*columns: pd.Series) -> list[dict]:
    rows = []
    for values in zip(*columns):
        key = tuple(v if isinstance(v, str) else None for v in values)
        r = _recent.get(key)
        if r is None:
            r = _scan_one(*key)
            _recent[key] = r
            if len(_recent) > RECENT_SCANS:
                _recent.popitem(last=False)
        else:
            _recent.move_to_end(key)
        rows.append(r)
    return rows


def _scan_batch(
    html: pd.Series, url: pd.Series, body_class: pd.Series, time_class: pd.Series
) -> pd.DataFrame:
    rows = _scan_rows(html, url, body_class, time_class, pd.Series([None] * len(html)))
    return pd.DataFrame(rows, columns=NODES_TYPE.names)


def _scan_parts_batch(
    html: pd.Series, url: pd.Series, body_class: pd.Series, time_class: pd.Series, parts: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(_scan_rows(html, url, body_class, time_class, parts), columns=NODES_AND_PARTS_TYPE.names)


_scan_udf = F.pandas_udf(_scan_batch, NODES_TYPE).asNondeterministic()
_scan_parts_udf = F.pandas_udf(_scan_parts_batch, NODES_AND_PARTS_TYPE).asNondeterministic()


def scan_nodes(
    html: Column, url: Column, body_class: Column, time_class: Column, parts: Column | None = None
) -> Column:
    """Struct of raw nodes for one page (see ``NODES_TYPE``).

    ``parts`` is an array of structs (tag, class_name, inside, skip_ids) naming
    further containers; the struct then has their text nodes in ``parts``.
    """
    if parts is None:
        return _scan_udf(html, url, body_class, time_class)
    return _scan_parts_udf(html, url, body_class, time_class, F.to_json(parts))


def _links_batch(html: pa.Array, url: pa.Array) -> pa.Array:
    pages = zip(html.to_pylist(), url.to_pylist())
    return pa.array([resolve_links(u, page_hrefs(h)) for h, u in pages], pa.list_(pa.string()))


_links_udf = F.arrow_udf(_links_batch, _ARR).asNondeterministic()


def scan_links(html: Column, url: Column) -> Column:
    """The ``links`` of :func:`scan_nodes`, several times faster than with all other nodes."""
    return _links_udf(html, url)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input arrives in
    fewer partitions than there are cores (e.g. one file of one row group), so
    the Python scan runs in parallel.  Inputs already split into enough
    partitions, as any large input is, pass unchanged and no shuffle is added;
    the shuffle therefore only ever moves an input smaller than about
    cores x ``spark.sql.files.maxPartitionBytes``."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores * 2)
    return df


def select_nodes(pages: DataFrame, html_col: str = "html", parts: Column | None = None) -> DataFrame:
    """Add ``nodes`` (scan output) and ``metas`` (first meta content by name/property).

    ``pages`` needs ``url`` and the profile columns ``body_class`` and
    ``time_class`` (nullable: pages of unprofiled sites still yield links).
    ``parts`` names further containers to read (see :func:`scan_nodes`).
    Sets the session's Arrow batches to ``ARROW_BATCH_ROWS`` rows at most: the
    size is read when a plan runs, so it can't be restored here.
    """
    spark = pages.sparkSession
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key, "10000")) > ARROW_BATCH_ROWS:
        spark.conf.set(key, str(ARROW_BATCH_ROWS))
    scanned = pages.withColumn(
        "nodes",
        scan_nodes(F.col(html_col), F.col("url"), F.col("body_class"), F.col("time_class"), parts),
    )
    return scanned.withColumn(
        "metas", F.map_from_arrays(F.col("nodes.meta_keys"), F.col("nodes.meta_values"))
    )
