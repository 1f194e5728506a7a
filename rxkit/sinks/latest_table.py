"""Tables of the latest row per key, kept as a snapshot and the runs added since.

Adding rows writes only those rows, as a *run*; now and then the snapshot and its
runs are merged into a new snapshot.  A small log names the folders that make up
the table.  Its entries are numbered as they are written, so the order doesn't hang
on the batch numbers of the job that feeds the table, which start anew with a new
checkpoint.  Adding rows twice changes nothing.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.operators import latest_by, merge_latest

_LOG_DDL = "number long, kind string, path string, day date"


class LatestTable:
    """The table below ``root``: per ``keys``, the row greatest by ``order``."""

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str], keys: Sequence[str], order: Sequence[str]):
        self.spark, self.root, self.columns, self.keys, self.order = spark, root, list(columns), list(keys), list(order)

    def log(self) -> DataFrame:
        """Every entry so far; none before the first rows are added."""
        try:
            return self.spark.read.schema(_LOG_DDL).parquet(f"{self.root}/_log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG_DDL)

    def last_day(self):
        """The latest day that runs were recorded under, or None."""
        return self.log().agg(F.max("day")).first()[0]

    def _record(self, kind: str, entries: Sequence[tuple]) -> None:
        last = self.log().agg(F.max("number")).first()[0] or 0
        rows = [(last + i, kind, path, day) for i, (path, day) in enumerate(entries, 1)]
        # One file, which appears whole or not at all.
        self.spark.createDataFrame(rows, _LOG_DDL).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def _parts(self) -> tuple[str | None, list[str]]:
        log = self.log()
        snapshot = log.where("kind = 'snapshot'").orderBy(F.desc("number")).first()
        runs = log.where("kind = 'run'")
        if snapshot is not None:
            runs = runs.where(F.col("number") > snapshot["number"])
        return snapshot and snapshot["path"], [r["path"] for r in runs.select("path").distinct().collect()]

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first are added."""
        snapshot, runs = self._parts()

        def rows(*paths):
            return self.spark.read.parquet(*paths).select(*self.columns) if paths else None

        return merge_latest(rows(snapshot) if snapshot else None, rows(*runs), self.keys, self.order)

    def add_runs(self, runs: Sequence[tuple]) -> None:
        """Make written folders, given as (path, day), part of the table, all at once."""
        self._record("run", runs)

    def add(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new run; a run that was never recorded is ignored."""
        path = f"{self.root}/run-{uuid.uuid4().hex}"
        latest_by(rows.select(*self.columns), self.keys, self.order).write.parquet(path)
        self.add_runs([(path, None)])

    def compact(self, after_runs: int = 1) -> None:
        """Merge everything into a new snapshot if at least ``after_runs`` runs have gathered."""
        if len(self._parts()[1]) >= after_runs:
            path = f"{self.root}/snapshot-{uuid.uuid4().hex}"
            self.read().write.parquet(path)
            self._record("snapshot", [(path, None)])
