"""Time-based views of intensity: trailing windows, day-over-day, rankings.

All of them start from operator-hours (one row per respondent and hour
after summing across names), so a respondent's window partition holds at
most one row per hour of the covered span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import epoch_hours, intensity
from gridlens.operators.marts import operator_hours


def trailing_24h_intensity(emissions: DataFrame) -> DataFrame:
    """Per (respondent, hour): intensity over the 24 clock hours ending there."""
    hours = operator_hours(emissions).withColumn("_h", epoch_hours(F.col("period_utc")))
    w = Window.partitionBy("respondent").orderBy("_h").rangeBetween(-23, 0)
    return hours.select(
        "respondent", "period_utc",
        F.count(F.lit(1)).over(w).cast("int").alias("hours_present"),
        intensity(F.sum("co2").over(w), F.sum("generation").over(w)).alias("trailing_intensity"),
    )


def intensity_day_over_day(emissions: DataFrame) -> DataFrame:
    """Each operator-hour's intensity beside the same hour one day earlier."""
    hours = operator_hours(emissions).withColumns({
        "_h": epoch_hours(F.col("period_utc")),
        "intensity": intensity(F.col("co2"), F.col("generation")),
    })
    w = Window.partitionBy("respondent").orderBy("_h").rangeBetween(-24, -24)
    prev = F.max("intensity").over(w)
    return hours.select(
        "respondent", "period_utc", "intensity", prev.alias("prev_intensity"),
    ).withColumn("change", F.col("intensity") - F.col("prev_intensity"))


def fuel_mix_shift(share_by_day: DataFrame) -> DataFrame:
    """Each daily fuel share beside the same fuel's share on the previous day."""
    w = (
        Window.partitionBy("respondent", "fuel_type_name")
        .orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    return share_by_day.select(
        "respondent", "day", "fuel_type_name", "generation_share",
        F.max("generation_share").over(w).alias("prev_share"),
    ).withColumn("share_change", F.col("generation_share") - F.col("prev_share"))


def cleanest_hours(hourly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` lowest-intensity hours per operator and UTC day.

    Hours with no positive generation are skipped; ties go to the earlier
    hour, then to the smaller respondent name. Planned as a window group
    limit, so each (respondent, day) keeps only ``k`` rows before ranking.
    """
    day = F.to_date("period_utc")
    cand = hourly.where(F.col("total_generation_mw") > 0).withColumn("day", day)
    w = Window.partitionBy("respondent", "day").orderBy(
        "carbon_intensity_g_per_kwh", "period_utc", "respondent_name"
    )
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "respondent", "day", F.col("rank").cast("int"), "period_utc", "respondent_name",
        "carbon_intensity_g_per_kwh",
    )


def cleanest_window(emissions: DataFrame, k: int = 4) -> DataFrame:
    """Per operator and UTC day, the ``k`` consecutive hours of lowest intensity.

    A window needs all ``k`` hours present on the same date, each with
    positive generation; ties go to the earliest start.
    """
    hours = operator_hours(emissions).withColumns({
        "day": F.to_date("period_utc"), "_h": epoch_hours(F.col("period_utc")),
    })
    w = Window.partitionBy("respondent", "day").orderBy("_h").rowsBetween(0, k - 1)
    spans = hours.select(
        "respondent", "day", "period_utc",
        F.count(F.lit(1)).over(w).alias("_n"),
        (F.max("_h").over(w) - F.col("_h")).alias("_span"),
        F.min("generation").over(w).alias("_min_gen"),
        F.sum("co2").over(w).alias("_co2"),
        F.sum("generation").over(w).alias("_gen"),
    ).where(
        (F.col("_n") == k) & (F.col("_span") == k - 1) & (F.col("_min_gen") > 0)
    ).withColumn("window_intensity", intensity(F.col("_co2"), F.col("_gen")))
    best = F.min_by(
        F.struct("period_utc", "window_intensity"),
        F.struct("window_intensity", "period_utc"),
    )
    return spans.groupBy("respondent", "day").agg(best.alias("_b")).select(
        "respondent", "day", F.col("_b.period_utc").alias("start_period"),
        F.col("_b.window_intensity").alias("window_intensity"),
    )


def respondent_daily_ranking(daily: DataFrame) -> DataFrame:
    """Operators ranked cleanest first per UTC day; ties share a rank.

    Days whose generation is not positive are left out. The window partition
    is one day across operators, bounded by the operator count.
    """
    cand = daily.where(F.col("total_generation_mw") > 0)
    w = Window.partitionBy("day").orderBy("carbon_intensity_g_per_kwh")
    return cand.select(
        "day", "respondent", "carbon_intensity_g_per_kwh",
        F.rank().over(w).cast("int").alias("rank"),
    )
