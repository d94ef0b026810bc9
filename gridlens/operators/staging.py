"""Staging layer: typed, renamed readings with incomplete rows dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGING_COLUMNS = [
    "energy_data_id", "period_utc", "respondent", "respondent_name", "fuel_type",
    "fuel_type_name", "generation_mw", "generation_units", "loaded_at", "period_hour",
]


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Keep readings whose period, respondent, fuel code and value are all set.

    Zero and negative values stay: storage charging and night-time solar are
    real readings.
    """
    return raw.where(
        F.col("period").isNotNull() & F.col("respondent").isNotNull()
        & F.col("fueltype").isNotNull() & F.col("value").isNotNull()
    )


def stage_generation(raw: DataFrame) -> DataFrame:
    """Rename and type raw readings into the staging relation.

    Derives ``period_hour``, the UTC hour of day (0-23). Text is neither
    trimmed nor recased: fuel names are matched exactly downstream.
    """
    return drop_incomplete(raw).select(
        F.col("id").cast("bigint").alias("energy_data_id"),
        F.col("period").cast("timestamp_ntz").alias("period_utc"),
        "respondent",
        "respondent_name",
        F.col("fueltype").alias("fuel_type"),
        F.col("type_name").alias("fuel_type_name"),
        F.col("value").cast("decimal(15,2)").alias("generation_mw"),
        F.col("value_units").alias("generation_units"),
        F.col("created_at").cast("timestamp_ntz").alias("loaded_at"),
        F.hour("period").cast("int").alias("period_hour"),
    )
