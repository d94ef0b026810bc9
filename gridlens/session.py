"""Session settings and scratch folders shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# All periods are UTC wall-clock values stored as timestamp_ntz; pinning the
# session zone keeps any timestamp/date conversion independent of the host.
UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (commit logs, stream state,
    published marts) put them under this folder so that they survive the loss
    of an executor. The setting is read from the session; it must be set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/gridlens/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_folders(spark: SparkSession, folders: int = 1000) -> Iterator[None]:
    """Tasks that write to up to ``folders`` partition folders keep a file open in each.

    By default Spark sorts a task's rows by folder first, which spills whole tables to disk.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, folders)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
