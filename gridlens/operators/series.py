"""Hourly series shape: stretches where a series reported, and the gaps between.

A series is one (respondent, fueltype). It holds at most one reading per
hour, so a series window is bounded by the hours covered, not by the data
volume, however large one operator is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import epoch_hours

SERIES = ["respondent", "fueltype"]


def _series_hours(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("period").isNotNull()).select(
        *SERIES, "period", epoch_hours(F.col("period")).alias("_h")
    )


def fuel_series_islands(raw: DataFrame) -> DataFrame:
    """Maximal runs of consecutive reported hours per series (gaps and islands).

    ``hour - dense_rank(hour)`` is constant along a run of consecutive hours
    and tolerates a repeated hour, so no de-duplicating shuffle is needed;
    the island aggregate reuses the window's partitioning.
    """
    hours = _series_hours(raw)
    rank = F.dense_rank().over(Window.partitionBy(*SERIES).orderBy("_h"))
    return hours.withColumn("_grp", F.col("_h") - rank).groupBy(*SERIES, "_grp").agg(
        F.min("period").alias("island_start"),
        F.max("period").alias("island_end"),
        (F.max("_h") - F.min("_h") + 1).cast("bigint").alias("hours"),
    ).drop("_grp")


def coverage_gaps(raw: DataFrame) -> DataFrame:
    """Maximal runs of missing hours strictly inside each series' span.

    A repeated hour has itself as its next hour, which is no gap.
    """
    hours = _series_hours(raw)
    w = Window.partitionBy(*SERIES).orderBy("_h")
    with_next = hours.withColumn("_next_h", F.lead("_h").over(w)).withColumn(
        "_next_period", F.lead("period").over(w)
    )
    gaps = with_next.where(F.col("_next_h") - F.col("_h") > 1)
    return gaps.select(
        *SERIES,
        F.timestamp_add("HOUR", F.lit(1), F.col("period")).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("_next_period")).alias("gap_end"),
        (F.col("_next_h") - F.col("_h") - 1).cast("bigint").alias("missing_hours"),
    )


def fill_missing_readings(raw: DataFrame) -> DataFrame:
    """Every hour of each series from its first to its last reading, missing ones estimated.

    A missing hour lies on the straight line between the readings around it and keeps
    the names of the one before. ``gap_hours`` is the length of its run of missing hours,
    0 for hours with a reading. One window finds each reading's successor; every reading
    then yields its own hour and the missing ones after it.
    """
    w = Window.partitionBy(*SERIES).orderBy("period")
    value = F.col("value").cast("double")
    steps = F.timestamp_diff("HOUR", F.col("period"), F.lead("period").over(w))
    spans = raw.where(F.col("period").isNotNull()).select(
        "period", "respondent", "respondent_name", "fueltype", "type_name", value.alias("_value"),
        F.lead(value).over(w).alias("_next"), F.greatest(F.coalesce(steps, F.lit(1)), F.lit(1)).alias("_steps"),
    )
    hours = spans.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_steps") - 1)).alias("_step"))
    filled = F.col("_step") > 0
    line = F.col("_value") + (F.col("_next") - F.col("_value")) * F.col("_step") / F.col("_steps")
    return hours.select(
        F.timestamp_add("HOUR", F.col("_step").cast("int"), F.col("period")).alias("period"),
        "respondent", "respondent_name", "fueltype", "type_name",
        F.when(filled, line).otherwise(F.col("_value")).alias("generation_mw"),
        filled.alias("is_filled"),
        F.when(filled, F.col("_steps") - 1).otherwise(0).cast("bigint").alias("gap_hours"),
    )
