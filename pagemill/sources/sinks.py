"""Writers for article tables, histories and run reports.

All writes go through Spark's file commit protocol, so a table (or a
partition of it) becomes visible only when its job commits, and a task
retried after a lost executor cannot leave half-written files behind.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as that file system takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def append_new(rows: DataFrame, root: str, key: list[str], partition_by: str | None = None) -> int:
    """Append rows whose ``key`` is not stored under ``root`` yet.

    Re-running the same batch appends nothing, which makes replays and
    reruns idempotent.  Returns nothing expensive: the caller reads back.
    """
    spark = rows.sparkSession
    if path_exists(spark, f"{root}/_SUCCESS") or path_exists(spark, root):
        try:
            existing = spark.read.parquet(root).select(*key).distinct()
            rows = rows.join(existing, key, "left_anti")
        except Exception as exc:  # an empty or foreign folder has no readable schema
            if "UNABLE_TO_INFER_SCHEMA" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
                raise
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(root)
    return 0


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version folder below ``root`` and return its path.

    Readers take the newest committed version (``read_latest``), so
    replacing a table is atomic: a version is either complete or ignored.
    """
    path = f"{root.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").parquet(path)
    return path


def versions(spark: SparkSession, root: str) -> list[str]:
    """The folders of all committed versions below ``root``, oldest first."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v-") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return [f"{root.rstrip('/')}/{name}" for name in sorted(names)]


def latest_version(spark: SparkSession, root: str) -> str | None:
    return max(versions(spark, root), default=None)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_version(spark, root)
    return spark.read.parquet(path) if path else None
