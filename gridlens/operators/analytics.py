"""Forecasts, anomaly flags and marginal intensity.

All three are window or aggregate compositions over operator-hours or
single series, so a window partition never holds more than one row per
hour of the covered span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import epoch_hours, intensity
from gridlens.operators.marts import operator_hours


def forecast_hourly_intensity(emissions: DataFrame, lookback_days: int = 14,
                              decay: float = 0.8) -> DataFrame:
    """Next-day hourly intensity per operator from a decayed same-hour history.

    For each operator, the forecast day follows its last reported day. The
    forecast for hour ``h`` is a ratio of weighted sums over the previous
    ``lookback_days`` days at hour ``h``: ``sum(w*co2) / (sum(w*gen) x 1000)``
    with ``w = decay ** age_in_days`` (age 0 is the last day). Like every
    intensity here it is a generation-weighted factor, never a mean of
    ratios; null when the weighted generation is 0.
    """
    hours = operator_hours(emissions).withColumns({
        "day": F.to_date("period_utc"), "hour": F.hour("period_utc"),
    })
    last = hours.groupBy("respondent").agg(F.max("day").alias("last_day"))
    aged = hours.join(last, "respondent").withColumn(
        "age", F.datediff(F.col("last_day"), F.col("day"))
    ).where(F.col("age") < lookback_days)
    w = F.pow(F.lit(decay), F.col("age"))
    agg = aged.groupBy("respondent", "last_day", "hour").agg(
        F.sum(w * F.col("co2").cast("double")).alias("_wc"),
        F.sum(w * F.col("generation").cast("double")).alias("_wg"),
        F.count_distinct("day").alias("basis_days"),
    )
    day = F.date_add(F.col("last_day"), 1)
    return agg.select(
        "respondent",
        day.alias("forecast_day"),
        F.timestamp_add("HOUR", F.col("hour"), day.cast("timestamp_ntz")).alias("period_utc"),
        F.col("hour").cast("int").alias("period_hour"),
        F.when(F.col("_wg") != 0, F.col("_wc") / (F.col("_wg") * F.lit(1000.0)))
        .alias("forecast_intensity"),
        "basis_days",
    )


def anomalous_readings(raw: DataFrame, window_hours: int = 24, min_points: int = 6,
                       threshold: float = 4.0, min_std_mw: float = 1.0,
                       rel_std: float = 0.05) -> DataFrame:
    """Readings far from their series' trailing pattern: spikes and sudden drops.

    A series is one (respondent, fueltype). Each reading is compared with
    the mean and standard deviation of the same series over the previous
    ``window_hours`` clock hours (at least ``min_points`` readings). The
    deviation is scaled by ``max(std, rel_std * |mean|, min_std_mw)`` so
    flat series do not flag rounding noise. ``|z| > threshold`` is flagged
    as ``spike`` (above) or ``drop`` (below).
    """
    s = raw.where(F.col("period").isNotNull() & F.col("value").isNotNull()).withColumn(
        "_h", epoch_hours(F.col("period"))
    ).withColumn("_v", F.col("value").cast("double"))
    w = Window.partitionBy("respondent", "fueltype").orderBy("_h").rangeBetween(-window_hours, -1)
    base = s.select(
        "id", "period", "respondent", "fueltype", "type_name", "value",
        F.count("_v").over(w).alias("baseline_points"),
        F.avg("_v").over(w).alias("baseline_mean"),
        F.stddev_pop("_v").over(w).alias("baseline_std"),
        "_v",
    ).where(F.col("baseline_points") >= min_points)
    scale = F.greatest(F.col("baseline_std"), F.abs(F.col("baseline_mean")) * F.lit(rel_std),
                       F.lit(min_std_mw))
    z = (F.col("_v") - F.col("baseline_mean")) / scale
    return base.withColumn("z_score", z).where(F.abs(F.col("z_score")) > threshold).select(
        "id", "period", "respondent", "fueltype", "type_name", "value", "baseline_points",
        "baseline_mean", "baseline_std", "z_score",
        F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("kind"),
    )


def marginal_intensity(emissions: DataFrame) -> DataFrame:
    """Marginal intensity per operator: CO2 change per unit of generation change.

    The regression slope of hour-to-hour changes in CO2 on hour-to-hour
    changes in generation, over consecutive hours only, in the same units
    as the average intensity (``co2 / (MW x 1000)``). Beside it: the number
    of hour pairs, the fit's r-squared and the operator's average intensity.
    This follows the published regression approach to marginal emissions
    factors (Siler-Evans, Azevedo and Morgan, 2012).
    """
    hours = operator_hours(emissions).withColumn("_h", epoch_hours(F.col("period_utc")))
    w = Window.partitionBy("respondent").orderBy("_h")
    deltas = hours.select(
        "respondent", "co2", "generation",
        (F.col("_h") - F.lag("_h").over(w)).alias("_gap"),
        (F.col("co2") - F.lag("co2").over(w)).cast("double").alias("_dc"),
        (F.col("generation") - F.lag("generation").over(w)).cast("double").alias("_dg"),
    )
    pairs = F.col("_gap") == 1
    agg = deltas.groupBy("respondent").agg(
        F.regr_count(F.when(pairs, F.col("_dc")), F.when(pairs, F.col("_dg"))).alias("pairs"),
        F.regr_slope(F.when(pairs, F.col("_dc")), F.when(pairs, F.col("_dg"))).alias("_slope"),
        F.regr_r2(F.when(pairs, F.col("_dc")), F.when(pairs, F.col("_dg"))).alias("r2"),
        F.sum("co2").alias("_co2"), F.sum("generation").alias("_gen"),
    )
    return agg.select(
        "respondent", "pairs",
        (F.col("_slope") / F.lit(1000.0)).alias("marginal_intensity"),
        "r2",
        intensity(F.col("_co2"), F.col("_gen")).alias("average_intensity"),
    )
