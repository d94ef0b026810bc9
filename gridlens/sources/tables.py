"""Typed readers for the tables of a data folder.

Each reader selects the declared columns with their declared types, so a
projection downstream still prunes the Parquet scan and filters reach it as
pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and return exactly ``schema``'s columns and types."""
    return _typed(spark.read.parquet(path), schema)


def generation_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, table_path(folder, "generation_raw"), schemas.GENERATION_RAW)


def fuel_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, table_path(folder, "fuel_factors"), schemas.FUEL_FACTORS)


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, table_path(folder, "feed_records"), schemas.FEED_RECORDS)


def pull_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, table_path(folder, "pull_runs"), schemas.PULL_RUNS)


def landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, table_path(folder, "landing_pages"), schemas.LANDING_PAGES)


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, table_path(folder, "api_responses"), schemas.API_RESPONSES)


def grid_demand(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, table_path(folder, "grid_demand"), schemas.GRID_DEMAND)


def grid_interchange(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed(spark, table_path(folder, "grid_interchange"), schemas.GRID_INTERCHANGE)


def generation_raw_from_catalog(spark: SparkSession, table: str) -> DataFrame:
    """The raw table from a catalog table name, typed like the Parquet reader."""
    return _typed(spark.read.table(table), schemas.GENERATION_RAW)


def generation_raw_from_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                             lower_id: int, upper_id: int, partitions: int) -> DataFrame:
    """The raw table from an existing database, read in ``partitions`` id ranges.

    Each task reads one range of the surrogate id, so the read is parallel
    instead of one connection streaming the whole table.
    """
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=partitions, properties=properties)
    return _typed(df, schemas.GENERATION_RAW)
