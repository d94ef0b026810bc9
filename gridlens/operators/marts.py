"""Marts: carbon intensity and fuel mix at hourly, daily and coarser grains.

Every intensity is a ratio of exact decimal sums, ``sum(co2) / (sum(gen) x
1000)``, i.e. a generation-weighted mean factor; never a mean of ratios. All
aggregations are plain ``groupBy`` sums, so Spark combines map-side before
the shuffle and a large operator's many fuel codes collapse early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import intensity, share

HOURLY_INTENSITY_COLUMNS = [
    "period_utc", "respondent", "respondent_name", "period_hour", "total_co2_grams",
    "total_generation_mw", "carbon_intensity_g_per_kwh",
]


def _sums(co2: str = "co2_grams", gen: str = "generation_mw",
          co2_as: str = "total_co2_grams", gen_as: str = "total_generation_mw") -> list:
    return [F.sum(co2).alias(co2_as), F.sum(gen).alias(gen_as)]


def _with_intensity(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "carbon_intensity_g_per_kwh",
        intensity(F.col("total_co2_grams"), F.col("total_generation_mw")),
    )


def hourly_intensity(emissions: DataFrame) -> DataFrame:
    """Each operator's carbon intensity in each hour.

    One row per (period_utc, respondent, respondent_name): a code reported
    under two names in one hour gives two rows. Null intensity when the
    hour's generation sums to 0; negative generation is kept, not clamped.
    """
    agg = emissions.groupBy("period_utc", "respondent", "respondent_name", "period_hour").agg(
        *_sums()
    )
    return _with_intensity(agg).select(*HOURLY_INTENSITY_COLUMNS)


def daily_rollup(emissions: DataFrame) -> DataFrame:
    """The 'daily' mart as originally shipped: hourly grain under a daily name.

    Kept for readers of that mart; :func:`daily_intensity` is the true daily
    figure.
    """
    return hourly_intensity(emissions)


def hourly_by_fuel(emissions: DataFrame) -> DataFrame:
    """Generation and CO2 summed per hour, operator and reported fuel."""
    return emissions.groupBy(
        "period_utc", "period_hour", "respondent", "respondent_name", "fuel_type", "fuel_type_name"
    ).agg(
        F.sum("generation_mw").alias("generation_mw"), F.sum("co2_grams").alias("co2_grams")
    )


def hourly_totals(by_fuel: DataFrame) -> DataFrame:
    """Each hourly fuel row plus its (period_utc, respondent) totals.

    The totals span all respondent names of the code in that hour. The
    window partition is one operator-hour, bounded by its fuel codes.
    """
    w = Window.partitionBy("period_utc", "respondent")
    return by_fuel.withColumns({
        "total_generation_mw": F.sum("generation_mw").over(w),
        "total_co2_grams": F.sum("co2_grams").over(w),
    })


def fuel_mix(emissions: DataFrame) -> DataFrame:
    """Each fuel's share of its operator's hourly generation and emissions.

    The emissions are hash-partitioned on (period_utc, respondent) once; the
    fuel aggregate and the total window both reuse that partitioning, so the
    mart costs a single shuffle of the readings.
    """
    by_fuel = hourly_by_fuel(emissions.repartition("period_utc", "respondent"))
    totals = hourly_totals(by_fuel)
    return totals.withColumns({
        "generation_share": share(F.col("generation_mw"), F.col("total_generation_mw")),
        "emissions_share": share(F.col("co2_grams"), F.col("total_co2_grams")),
    })


def operator_hours(emissions: DataFrame) -> DataFrame:
    """Hourly totals per (period_utc, respondent) across respondent names."""
    return emissions.groupBy("respondent", "period_utc").agg(
        F.sum("co2_grams").alias("co2"), F.sum("generation_mw").alias("generation")
    )


def daily_intensity(emissions: DataFrame) -> DataFrame:
    """Each operator's intensity per UTC calendar day, as a ratio of daily sums."""
    agg = emissions.groupBy("respondent", F.to_date("period_utc").alias("day")).agg(
        *_sums(), F.count_distinct("period_utc").alias("hours")
    )
    return _with_intensity(agg).select(
        "respondent", "day", "total_co2_grams", "total_generation_mw",
        "carbon_intensity_g_per_kwh", "hours",
    )


def daily_intensity_local(emissions: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """As :func:`daily_intensity`, with days in time zone ``tz`` (DST-aware).

    A local day can therefore hold 23 or 25 hours.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("period_utc"))
    agg = emissions.groupBy("respondent", F.to_date(local).alias("day")).agg(
        *_sums(), F.count_distinct("period_utc").alias("hours")
    )
    return _with_intensity(agg).select(
        "respondent", "day", "total_co2_grams", "total_generation_mw",
        "carbon_intensity_g_per_kwh", "hours",
    )


def monthly_intensity(emissions: DataFrame) -> DataFrame:
    """Each operator's intensity per UTC calendar month (first day of month)."""
    month = F.trunc(F.to_date("period_utc"), "month").alias("month")
    agg = emissions.groupBy("respondent", month).agg(*_sums())
    return _with_intensity(agg).select(
        "respondent", "month", "total_co2_grams", "total_generation_mw",
        "carbon_intensity_g_per_kwh",
    )


def hour_of_day_profile(emissions: DataFrame) -> DataFrame:
    """Each operator's pooled intensity by UTC hour of day over all dates."""
    agg = emissions.groupBy("respondent", "period_hour").agg(
        *_sums(), F.count_distinct(F.to_date("period_utc")).alias("days")
    )
    return _with_intensity(agg).select(
        "respondent", "period_hour", "total_co2_grams", "total_generation_mw",
        "carbon_intensity_g_per_kwh", "days",
    )


def system_hourly_intensity(emissions: DataFrame) -> DataFrame:
    """Intensity of all operators together in each hour."""
    agg = emissions.groupBy("period_utc").agg(
        *_sums(), F.count_distinct("respondent").alias("respondents")
    )
    return _with_intensity(agg).select(
        "period_utc", "total_co2_grams", "total_generation_mw", "carbon_intensity_g_per_kwh",
        "respondents",
    )


def _fuel_shares(by_fuel: DataFrame, group: list[str]) -> DataFrame:
    w = Window.partitionBy(*group)
    return by_fuel.withColumns({
        "generation_share": share(F.col("generation_mw"), F.sum("generation_mw").over(w)),
        "emissions_share": share(F.col("co2_grams"), F.sum("co2_grams").over(w)),
    })


def fuel_share_by_day(emissions: DataFrame) -> DataFrame:
    """Daily fuel mix per operator: each fuel name's share of the day.

    Shares divide by the day's totals over all fuels; null when a total is 0.
    The day-grain sums shrink the readings about 24-fold map-side, so the
    aggregate shuffles first and the (small) operator-day window second.
    """
    day = F.to_date("period_utc").alias("day")
    by_fuel = emissions.groupBy("respondent", day, "fuel_type_name").agg(
        F.sum("generation_mw").alias("generation_mw"), F.sum("co2_grams").alias("co2_grams")
    )
    return _fuel_shares(by_fuel, ["respondent", "day"]).select(
        "respondent", "day", "fuel_type_name", "generation_mw", "co2_grams",
        "generation_share", "emissions_share",
    )


def fuel_share_overall(emissions: DataFrame) -> DataFrame:
    """Fuel mix per operator over the whole input range."""
    by_fuel = emissions.groupBy("respondent", "fuel_type_name").agg(
        F.sum("generation_mw").alias("generation_mw"), F.sum("co2_grams").alias("co2_grams")
    )
    return _fuel_shares(by_fuel, ["respondent"]).select(
        "respondent", "fuel_type_name", "generation_mw", "co2_grams", "generation_share",
        "emissions_share",
    )


def fuel_generation_by_day(emissions: DataFrame) -> DataFrame:
    """Generation and CO2 per fuel name per UTC day across all operators."""
    return emissions.groupBy(F.to_date("period_utc").alias("day"), "fuel_type_name").agg(
        F.sum("generation_mw").alias("generation_mw"),
        F.sum("co2_grams").alias("co2_grams"),
        F.count_distinct("respondent").alias("respondents"),
    )


def pivot_column_name(fuel: str) -> str:
    """Column name of a fuel in :func:`fuel_mix_pivot`: ``gen_`` + lower snake case."""
    return "gen_" + "".join(ch if ch.isalnum() else "_" for ch in fuel.lower())


def fuel_mix_pivot(emissions: DataFrame, fuels: list[str]) -> DataFrame:
    """Wide hourly fuel mix: one generation column per fuel name in ``fuels``.

    One row per (period_utc, respondent) with ``gen_<fuel>`` for each listed
    name (null when that fuel did not report that hour), ``gen_unlisted`` for
    all other names, and the hour's total generation and CO2. Written as
    conditional sums in a single aggregate, so it costs one shuffle and has a
    schema fixed by ``fuels`` rather than by the data.
    """
    name = F.col("fuel_type_name")
    listed = name.isin(fuels)
    cols = [
        F.sum(F.when(name == F.lit(f), F.col("generation_mw"))).alias(pivot_column_name(f))
        for f in fuels
    ]
    return emissions.groupBy("period_utc", "respondent").agg(
        *cols,
        F.sum(F.when(~listed | name.isNull(), F.col("generation_mw"))).alias("gen_unlisted"),
        F.sum("generation_mw").alias("total_generation_mw"),
        F.sum("co2_grams").alias("total_co2_grams"),
    )
