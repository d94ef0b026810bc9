"""Archiving each pull's records untransformed, before anything is loaded.

Records are written as JSON Lines, one folder per pull named by the pull's
UTC start time (``pull=YYYYMMDDTHHMMSSZ``). Only the records are kept: no
request parameters, no credentials. Re-archiving a pull replaces that
pull's folder through Spark's dynamic partition overwrite and leaves every
other pull alone, so archiving twice leaves the same content. Tasks write
their share of each pull in parallel; a large pull is never funnelled
through one writer. The files are compressed, since JSON repeats every field
name in every record: plain text takes over ten times the room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schemas
from gridlens.operators.feed import ok_pulls
from gridlens.session import unsorted_folders

STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

# Compressed files can't be split, so a reader needs several for a large pull.
RECORDS_PER_FILE = 1_000_000


def archive_pull_records(feed: DataFrame, runs: DataFrame, archive_dir: str) -> None:
    """Write the records of every ``ok`` pull to ``archive_dir`` as JSON Lines."""
    stamped = feed.join(ok_pulls(runs), "run_id", "inner").withColumn(
        "pull", F.date_format(F.col("run_ts"), STAMP_FORMAT)
    )
    with unsorted_folders(feed.sparkSession):
        (
            stamped.select(*[f.name for f in schemas.FEED_RECORDS.fields], "pull")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("ignoreNullFields", False)
            .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
            .partitionBy("pull").json(archive_dir)
        )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived records with their declared all-text schema (nulls kept)."""
    schema = T.StructType(schemas.FEED_RECORDS.fields + [T.StructField("pull", T.StringType())])
    return spark.read.schema(schema).json(archive_dir).drop("pull")
