"""Data-quality checks and profiles of the raw, factor, staging and emissions relations.

Every check is an aggregate that returns its failures as a DataFrame; the
publishing step decides what to do with them. Checks that only count are
folded into a single aggregate per relation, so each relation is scanned
once for all of its not-null checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.sources.factors import FactorTable

ERROR = "error"
WARN = "warn"


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column_name`` and the number of null rows."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, failures)")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row: distinct non-null values of ``column`` occurring more than once."""
    repeated = (
        df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(column).alias("column_name"), "failures"
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: combinations of ``columns`` occurring more than once (nulls group)."""
    repeated = df.groupBy(*columns).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("failures"))


def _declared(relation: str, df: DataFrame, not_null: list[str], unique: str | None = None,
              warn: tuple[str, ...] = ()) -> DataFrame:
    """Report rows for a relation's null counts and one unique column, from a single scan."""
    nulls = {c: f"null_{i}" for i, c in enumerate(not_null)}
    counts = [F.count_if(F.col(c).isNull()).alias(name) for c, name in nulls.items()]
    checks = [("not_null", c, WARN if c in warn else ERROR, name) for c, name in nulls.items()]
    if unique is None:
        totals = df.agg(*counts)
    else:
        groups = df.groupBy(F.col(unique).alias("key")).agg(F.count("*").alias("rows"), *counts)
        totals = groups.agg(
            F.count_if(F.col("key").isNotNull() & (F.col("rows") > 1)).alias("repeated"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in nulls.values()],
        )
        checks.append(("unique", unique, ERROR, "repeated"))
    return totals.select(F.inline(F.array(*[
        F.struct(
            F.lit(relation).alias("relation"), F.lit(check).alias("check_name"), F.lit(column).alias("columns"),
            F.lit(severity).alias("severity"), F.col(name).cast("bigint").alias("failures"),
        )
        for check, column, severity, name in checks
    ])))


def quality_report(raw: DataFrame, factors: DataFrame, staging: DataFrame,
                   emissions: DataFrame) -> DataFrame:
    """The twenty declared checks with severity, failures and status.

    ``fail`` marks an error-severity failure; a warn-severity failure is
    ``warn``. The emissions factor check runs after the default factor is
    applied, as declared, so it reports unknown fuels only via
    :func:`check_imputation`.
    """
    reading = ["period_utc", "respondent", "fuel_type"]
    factor = "emissions_factor_gco2_per_kwh"
    combination = check_unique_combination(staging, reading).select(
        F.lit("staging").alias("relation"), F.lit("unique_combination").alias("check_name"),
        F.lit(",".join(reading)).alias("columns"), F.lit(ERROR).alias("severity"), "failures",
    )
    report = (
        _declared("raw", raw, ["period", "respondent"])
        .unionByName(_declared("factors", factors, ["fuel_type_name", factor], "fuel_type_name"))
        .unionByName(_declared("staging", staging, ["energy_data_id", *reading, "generation_mw"], "energy_data_id"))
        .unionByName(combination)
        .unionByName(_declared(
            "emissions", emissions, ["energy_data_id", *reading, "fuel_type_name", "co2_grams", factor],
            "energy_data_id", warn=(factor,),
        ))
    )
    failed = F.when(F.col("severity") == ERROR, "fail").otherwise("warn")
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(failed))


def check_freshness(raw: DataFrame, now: dt.datetime, warn_hours: float = 12,
                    error_hours: float = 24) -> DataFrame:
    """Age of the newest ``created_at`` against warning and error thresholds."""
    now_lit = F.lit(now.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    newest = raw.agg(F.max("created_at").alias("newest_loaded_at"))
    age = (F.timestamp_diff("MICROSECOND", F.col("newest_loaded_at"), now_lit) / F.lit(3.6e9))
    status = (
        F.when(F.col("newest_loaded_at").isNull() | (F.col("age_hours") > error_hours),
               F.lit("error"))
        .when(F.col("age_hours") > warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.withColumn("age_hours", age.cast("double")).withColumn("status", status)


def check_intensity_bounds(hourly: DataFrame, lo: float = 0.0, hi: float = 1.5) -> DataFrame:
    """Hourly intensities checked, outside [lo, hi], and null."""
    x = F.col("carbon_intensity_g_per_kwh")
    return hourly.agg(
        F.count(x).alias("checked"),
        F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias("failures"),
        F.count_if(x.isNull()).alias("null_intensity"),
    )


def check_imputation(emissions: DataFrame) -> DataFrame:
    """Fuel names that fell back to the default factor: rows, MW, operators."""
    return emissions.where(F.col("is_emissions_factor_imputed")).groupBy("fuel_type_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("generation_mw").alias("generation_mw"),
        F.count_distinct("respondent").alias("respondents"),
    )


def check_accepted_fuels(raw: DataFrame, factors: FactorTable) -> DataFrame:
    """Reported fuel names the factor table lacks, with their rows and MW."""
    known = factors.for_join().select(F.col("fuel_type_name").alias("type_name"))
    return raw.join(known, "type_name", "left_anti").groupBy("type_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("value").alias("generation_mw")
    )


def unit_mismatch_check(raw: DataFrame) -> DataFrame:
    """Series whose units are not exactly ``MW``, with rows and period span."""
    return raw.where(~F.col("value_units").eqNullSafe(F.lit("MW"))).groupBy(
        "respondent", "fueltype", "value_units"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def negative_generation_report(raw: DataFrame) -> DataFrame:
    """Per operator and fuel name: negative readings, their MW sum and minimum."""
    return raw.where(F.col("value") < 0).groupBy("respondent", "type_name").agg(
        F.count(F.lit(1)).alias("negative_rows"),
        F.sum("value").alias("negative_mw"),
        F.min("value").alias("min_value"),
    )


def respondent_name_changes(raw: DataFrame) -> DataFrame:
    """Codes seen under two or more names, one row per (code, name) with its span."""
    per_name = raw.groupBy("respondent", "respondent_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    multi = (
        per_name.where(F.col("respondent_name").isNotNull()).groupBy("respondent")
        .agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") >= 2).select("respondent")
    )
    return per_name.join(multi, "respondent", "left_semi")


def fuel_catalog(raw: DataFrame, factors: FactorTable) -> DataFrame:
    """Per (fuel code, fuel name): operators, rows, period span, known to the factors."""
    known = factors.for_join().select(
        F.col("fuel_type_name").alias("type_name"), F.lit(True).alias("has_factor")
    )
    cat = raw.groupBy("fueltype", "type_name").agg(
        F.count_distinct("respondent").alias("respondents"),
        F.count(F.lit(1)).alias("rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    return cat.join(known, "type_name", "left").select(
        "fueltype", "type_name", "respondents", "rows", "first_period", "last_period",
        F.coalesce(F.col("has_factor"), F.lit(False)).alias("has_factor"),
    )


def imputation_exposure(emissions: DataFrame) -> DataFrame:
    """Per operator and UTC day: how much generation and CO2 rest on the default factor.

    ``imputed_share`` is the imputed generation over all generation (null
    when the day's generation is 0), so a reader can tell which intensities
    lean on guessed factors.
    """
    flag = F.col("is_emissions_factor_imputed")
    agg = emissions.groupBy("respondent", F.to_date("period_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flag).alias("imputed_rows"),
        F.sum("generation_mw").alias("generation_mw"),
        F.coalesce(F.sum(F.when(flag, F.col("generation_mw"))), F.lit(0).cast("decimal(25,2)"))
        .alias("imputed_generation_mw"),
        F.coalesce(F.sum(F.when(flag, F.col("co2_grams"))), F.lit(0).cast("decimal(38,6)"))
        .alias("imputed_co2_grams"),
    )
    return agg.withColumn(
        "imputed_share",
        F.when(F.col("generation_mw") != 0,
               F.col("imputed_generation_mw").cast("double") / F.col("generation_mw").cast("double")),
    )
