"""An append-only store of runs whose tables become visible together.

A run writes its tables (articles, history, outcomes) into a folder of its own
and is then committed by one small record.  Readers see committed runs only, so
a run that stops between two writes leaves nothing behind that anyone reads and
can simply be repeated.  Nothing stored is ever rewritten.  One writer at a time
is assumed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.sources.sinks import file_system


class Run(NamedTuple):
    """One attempt at a run; its tables lie in folders that no other attempt uses."""

    name: str
    attempt: str

    @property
    def folder(self) -> str:
        return f"run={self.name}/attempt={self.attempt}"


class RunStore:
    """Committed runs below ``root``, a folder that every executor sees."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def committed(self) -> dict[str, Run]:
        """The committed runs by name, in order of the names."""
        fs, records = file_system(self.spark, f"{self.root}/_commits")
        if not fs.exists(records):
            return {}
        names = (status.getPath().getName().rpartition("@") for status in fs.listStatus(records))
        return {name: Run(name, attempt) for name, _, attempt in sorted(names)}

    def start(self, name: str) -> Run:
        """A new attempt at the run ``name``, which must not be committed yet."""
        if name in self.committed():
            raise ValueError(f"run {name} is committed already")
        return Run(name, uuid.uuid4().hex[:12])

    def write(self, run: Run, tables: dict[str, DataFrame], partition_by: dict[str, str] | None = None) -> None:
        """Write tables of ``run``, several at a time."""

        def save(table: str) -> None:
            columns = [c for c in [(partition_by or {}).get(table)] if c]
            tables[table].write.partitionBy(*columns).parquet(f"{self.root}/{table}/{run.folder}")

        with ThreadPoolExecutor(len(tables)) as writers:
            list(writers.map(save, tables))

    def start_all(self, names: list[str]) -> list[Run]:
        """A new attempt at each of several runs, to be written together by :meth:`write_all`."""
        attempt = uuid.uuid4().hex[:12]
        return [Run(self.start(name).name, attempt) for name in names]

    def write_all(self, runs: list[Run], tables: dict[str, DataFrame]) -> None:
        """Write tables of all ``runs`` at once; their column ``run`` names each row's run."""

        def save(table: str) -> None:
            rows = tables[table].hint("rebalance", "run").withColumn("attempt", F.lit(runs[0].attempt))
            rows.write.mode("append").partitionBy("run", "attempt").parquet(f"{self.root}/{table}")
            for run in runs:  # a run without rows has an empty folder
                fs, folder = file_system(self.spark, f"{self.root}/{table}/{run.folder}")
                fs.mkdirs(folder)

        with ThreadPoolExecutor(len(tables)) as writers:
            list(writers.map(save, tables))

    def commit(self, run: Run) -> None:
        """Make everything written for ``run`` visible at once."""
        fs, record = file_system(self.spark, f"{self.root}/_commits/{run.name}@{run.attempt}")
        fs.create(record, False).close()

    def read(self, table: str, schema: str, runs: list[Run] | None = None) -> DataFrame:
        """``table`` of all committed runs (or of ``runs``), with the name of each row's ``run``."""
        schema = f"{schema}, run string, attempt string"
        runs = list(self.committed().values()) if runs is None else runs
        if not runs:
            return self.spark.createDataFrame([], schema).drop("attempt")
        base = f"{self.root}/{table}"
        rows = self.spark.read.schema(schema).option("basePath", base)
        return rows.parquet(*(f"{base}/{run.folder}" for run in runs)).drop("attempt")
