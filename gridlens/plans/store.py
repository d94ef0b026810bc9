"""Date-partitioned tables rewritten copy-on-write, with a commit log.

Loads must commit as a whole, write nothing on failure and resume after a
stop. Parquet alone cannot do that, so each write lands in a new folder
``data/version=<id>/period_date=<day>/`` holding only the days it rewrites,
and becomes visible only when its commit record is written afterwards.
A reader takes, for each day, the newest committed folder holding it.
Several small changes in turn can be committed at once: each is a version of
its own that stores only the rows it changed, and a last version holds the
days as all of them leave them.
Uncommitted folders left by a failed run are never read and never removed.

Everything is written and read through Spark into the shared folder given
by the caller, so it works on any file system the cluster uses.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("dates", T.ArrayType(T.DateType())),
    T.StructField("max_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_ids", T.ArrayType(T.LongType())),
    T.StructField("changes", T.StringType()),
])


class DateVersionedTable:
    """A table of rows with a day column, stored under ``root``.

    ``day_of`` names the timestamp column whose UTC date partitions the rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, day_of: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.day_of = day_of
        self._log: list | None = None

    # -- log ---------------------------------------------------------------
    def commits(self) -> list:
        """Committed versions, oldest first (a small log: one row per commit).

        The log is read once per table object and extended by its own
        commits; there is one writer per table.
        """
        if self._log is None:
            try:
                log = (
                    self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True)
                    .json(f"{self.root}/_commits")
                )
                self._log = sorted(log.collect(), key=lambda r: r["version"])
            except AnalysisException:
                self._log = []
        return list(self._log)

    def applied_runs(self) -> set[int]:
        """Every run recorded by a commit, singly or as part of a group."""
        out = set()
        for c in self.commits():
            if c["run_id"] is not None:
                out.add(c["run_id"])
            out.update(c["run_ids"] or [])
        return out

    def max_id(self) -> int:
        ids = [c["max_id"] for c in self.commits() if c["max_id"] is not None]
        return max(ids) if ids else 0

    # -- read --------------------------------------------------------------
    def _day_folders(self, dates=None, version: int | None = None) -> list[str]:
        newest: dict = {}
        for c in self.commits():
            if version is not None and c["version"] > version:
                break
            for d in c["dates"] or []:
                newest[d] = c["folder"]
        wanted = newest if dates is None else {d: newest[d] for d in dates if d in newest}
        return [
            f"{self.root}/data/version={folder}/period_date={d.isoformat()}"
            for d, folder in sorted(wanted.items())
        ]

    def read(self, dates=None, version: int | None = None) -> DataFrame:
        """The committed table, or only the given days (partition-pruned by path).

        With ``version``, as it stood after that commit; later ones never change its files.
        """
        folders = self._day_folders(dates, version)
        full = T.StructType(self.schema.fields + [
            T.StructField("version", T.StringType()), T.StructField("period_date", T.DateType()),
        ])
        if folders:
            df = (
                self.spark.read.schema(full).option("basePath", f"{self.root}/data")
                .parquet(*folders).select(*self.schema.fieldNames())
            )
        else:
            df = self.spark.createDataFrame([], self.schema)
        seen = [c for c in self.commits() if version is None or c["version"] <= version]
        if seen and seen[-1]["changes"]:
            df = self._changed(df, seen[-1], dates)
        return df

    def _changed(self, df: DataFrame, last, dates) -> DataFrame:
        """``df`` with the rows changed by the commits up to ``last``, which share its folder of changes."""
        stored = T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])
        rows = self.spark.read.schema(stored).parquet(f"{self.root}/changes/{last['changes']}").where(
            F.col("version") <= last["version"]
        )
        if dates is not None:
            rows = rows.where(F.to_date(self.day_of).isin(list(dates)))
        newest = rows.groupBy("id").agg(F.max_by(F.struct(*self.schema.fieldNames()), "version").alias("row")).select("row.*")
        return df.join(newest.select("id"), "id", "left_anti").select(*df.columns).unionByName(newest)

    # -- write -------------------------------------------------------------
    def days_in(self, df: DataFrame) -> list:
        """Distinct UTC days of ``df`` (bounded by the days covered)."""
        rows = df.select(F.to_date(self.day_of).alias("d")).distinct().collect()
        return sorted(r["d"] for r in rows if r["d"] is not None)

    def commit(self, df: DataFrame, dates: list, label: str, run_id: int | None = None,
               run_ids: list[int] | None = None) -> int:
        """Write ``df`` (rows of exactly ``dates``) as a new version, then commit it.

        The rows of each listed day replace that day as a whole. The largest
        id written is observed during the write itself (no second pass). The
        commit record is written last; if anything fails before it, readers
        keep seeing the previous version.
        """
        version = self._next_version()
        folder, max_id = self._write(df, dates, version)
        self._record([(version, folder, list(dates), max_id, label, run_id, run_ids, None)])
        return version

    def commit_in_turn(self, changes: DataFrame, steps: list[tuple[str, int]], df: DataFrame, dates: list, label: str) -> int:
        """Commit one version for each of ``steps`` (label and run_id), then ``df`` as they leave ``dates``.

        ``changes`` are the rows that each step changed, whole and known by their ``id``, with the
        number of the step from 1 in ``step``. All versions become visible together, when their
        records are written in one file. Returns the version of the first step.
        """
        first = self._next_version()
        name = uuid.uuid4().hex
        changes.select(*self.schema.fieldNames(), (F.col("step") + F.lit(first - 1)).cast("long").alias("version")).write.parquet(
            f"{self.root}/changes/{name}"
        )
        version = first + len(steps)
        folder, max_id = self._write(df, dates, version)
        rows = [(first + i, None, [], None, text, run_id, None, name) for i, (text, run_id) in enumerate(steps)]
        self._record([*rows, (version, folder, list(dates), max_id, label, None, None, None)])
        return first

    def _next_version(self) -> int:
        previous = self.commits()
        return (previous[-1]["version"] + 1) if previous else 1

    def _write(self, df: DataFrame, dates: list, version: int) -> tuple[str, int | None]:
        """Write the rows of whole days to a new folder; returns it and the largest id so far."""
        folder = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.root}/data/version={folder}"
        out = df.select(*self.schema.fieldNames()).withColumn(
            "period_date", F.to_date(self.day_of)
        )
        # Rebalance on the day so adaptive execution writes each day in as few
        # files as its size needs (splitting only a large day), instead of
        # one small file per day from every shuffle partition.
        has_id = "id" in self.schema.fieldNames() and bool(dates)  # no rows, nothing to observe
        seen = Observation(f"commit-{folder}")
        if has_id:
            out = out.observe(seen, F.max("id").alias("max_id"))
        out.hint("rebalance", "period_date").write.partitionBy("period_date").parquet(target)
        max_id = None
        if has_id:
            max_id = max(int(seen.get.get("max_id") or 0), self.max_id())
        return folder, max_id

    def _record(self, rows: list[tuple]) -> None:
        """Make versions visible by writing their commit records, in one file."""
        previous = self.commits()
        record = self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
        record.write.json(f"{self.root}/_commits/{uuid.uuid4().hex}")
        self._log = previous + sorted(record.collect(), key=lambda r: r["version"])
