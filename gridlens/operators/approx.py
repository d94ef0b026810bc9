"""Approximate summaries for dashboards over long histories.

They use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which combine map-side: a large operator or pull costs a
sketch per partition, never a sort of its rows on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.schemas import READING_KEY

# Quantile sketch accuracy: rank error about 1 / ACCURACY of n (0.01%).
QUANTILE_ACCURACY = 10_000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_intensity_quantiles(hourly: DataFrame,
                               quantiles: tuple[float, float, float] = (0.1, 0.5, 0.9)
                               ) -> DataFrame:
    """Per operator: exact count and approximate p10, p50, p90 of hourly intensity."""
    x = F.col("carbon_intensity_g_per_kwh")
    q = F.percentile_approx(x, list(quantiles), QUANTILE_ACCURACY)
    return hourly.where(x.isNotNull()).groupBy("respondent").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "respondent", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def approx_generation_quantiles(raw: DataFrame) -> DataFrame:
    """Per fuel name: exact row count and approximate p50 and p95 of the value."""
    q = F.percentile_approx(F.col("value"), [0.5, 0.95], QUANTILE_ACCURACY)
    return raw.where(F.col("value").isNotNull()).groupBy("type_name").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "type_name", "n",
        F.col("_q")[0].cast("decimal(15,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(15,2)").alias("p95"),
    )


def approx_distinct_keys_per_run(feed: DataFrame) -> DataFrame:
    """Per pull: estimated distinct (period, respondent, fueltype) texts, and rows.

    A null text counts as a value of its own: each key part is paired with a
    null flag, so (null, 'A') and ('A', null) stay distinct.
    """
    parts = []
    for c in READING_KEY:
        parts += [F.col(c), F.col(c).isNull()]
    key = F.struct(*parts)
    return feed.groupBy("run_id").agg(
        F.approx_count_distinct(key, DISTINCT_RSD).alias("approx_keys"),
        F.count(F.lit(1)).alias("rows"),
    )
