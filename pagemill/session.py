"""Session settings and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: AQE re-plans joins and coalesces or splits
# skewed shuffle partitions at run time; times are UTC throughout.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "pagemill", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it; it must be
    storage that every executor sees.  A single-machine (``local``) session
    that names none gets a fresh scratch folder; any other session must name
    one, and the job raises otherwise.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and _is_local(spark):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running this job"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df, label: str = "stage"):
    """Write ``df`` once as Parquet below the shared checkpoint folder and
    continue from what was written.

    Used where a job reads one expensive intermediate (the scanned pages) in
    several branches, e.g. an aggregate joined back to its own input: without
    it every branch would run the HTML scan again.  The written table cuts the
    lineage, so a lost executor never forces the scan to re-run, and later
    reads prune columns.  (An eager ``Dataset.checkpoint`` would compute the
    plan twice, once to count and once to write.)
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def materialize_bucketed(df, keys: list[str], label: str = "stage"):
    """Like :func:`materialize`, with the rows bucketed by ``keys``.

    Joins and aggregates on exactly these keys then read the table without
    shuffling it, which pays for tables that a loop joins again and again.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, label)
    name = f"{label.replace('-', '_')}_{uuid.uuid4().hex}"
    rows = df.repartition(buckets, *keys)
    rows.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    table = spark.table(name)
    # Only the catalog entry goes; the files stay, and the plan knows their buckets.
    spark.sql(f"DROP TABLE {name}")
    return table


# Largest table, in rows and in characters written as JSON, that is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_CHARS = 64_000_000


def broadcast_if_small(df, max_rows: int = MAX_BROADCAST_ROWS, max_chars: int = MAX_BROADCAST_CHARS):
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and ``max_chars`` characters.

    Both are counted on the table itself (a cheap job, for it stops past
    ``max_rows``), so the bound is checked, not estimated.  A larger table is
    returned unmarked and joined the ordinary way, where adaptive execution
    splits the partitions of hot keys.
    """
    from pyspark.sql import functions as F

    size = F.sum(F.length(F.to_json(F.struct("*"))))
    rows, chars = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and chars <= max_chars else df


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_READY: set[str] = set()


def ready(spark: SparkSession) -> None:
    """Prepare a session for the jobs, once per application.

    Times are handled in UTC (dates and formatted times derive from it).  In a
    single-machine session the package is added to the Python files of the
    session, so Python workers import the same code; on a cluster it is
    deployed with the job (``--py-files``).
    """
    app = spark.sparkContext.applicationId
    if app in _READY:
        return
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if _is_local(spark):
        ship_package(spark)
    _READY.add(app)


def ship_package(spark: SparkSession, workdir: str | None = None) -> str | None:
    """Zip this package into ``workdir`` and add it to the session's Python files,
    so executors import the same code as the driver (like ``--py-files``).

    Without ``workdir`` the zip goes to a fresh folder below the shared
    checkpoint folder when that is a local path (a single-machine session);
    on a cluster with remote storage the package is expected to be deployed
    with the job (``--py-files``) and nothing is done.
    """
    import os
    import zipfile

    if workdir is None:
        root = shared_dir(spark)
        if root.startswith("file:"):
            root = root[len("file:"):]
        if "://" in root or root.startswith(("hdfs:", "s3", "gs:", "abfs")):
            return None
        workdir = f"{root}/package-{uuid.uuid4().hex[:8]}"
        os.makedirs(workdir, exist_ok=True)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(workdir, "pagemill.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _READY.add(spark.sparkContext.applicationId)
    return archive
