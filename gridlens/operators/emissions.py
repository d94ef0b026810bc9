"""Emission factors onto readings, and the CO2 of every reading.

The factor table is a validated dimension of a dozen rows, which Spark broadcasts
by its own size check: the fact table is then not shuffled for the join. The default factor is a
literal taken from the validated table, so no cross join is needed either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.sources.factors import FactorTable

EMISSIONS_COLUMNS = [
    "energy_data_id", "period_utc", "period_hour", "respondent", "respondent_name",
    "fuel_type", "fuel_type_name", "generation_mw", "generation_units", "loaded_at",
    "emissions_factor_gco2_per_kwh", "is_emissions_factor_imputed", "co2_grams",
]


class UnknownFuelError(ValueError):
    """A reading names a fuel that the factor table does not know."""


def join_factors(staging: DataFrame, factors: FactorTable) -> DataFrame:
    """Add ``raw_emissions_factor``: the factor of the exact fuel name, else null.

    A left join on the exact, case- and space-sensitive name; the row count
    never changes because validated factor names are unique.
    """
    dim = factors.for_join().select(
        F.col("fuel_type_name").alias("_factor_name"),
        F.col("emissions_factor_gco2_per_kwh").alias("raw_emissions_factor"),
    )
    return staging.join(dim, staging["fuel_type_name"] == dim["_factor_name"], "left").drop(
        "_factor_name"
    )


def impute_factors(joined: DataFrame, factors: FactorTable) -> DataFrame:
    """Fall back to the default factor for unknown names and flag the fallback.

    A matched factor of 0, and a fuel actually named ``Other``, are matches,
    not imputations.
    """
    default = F.lit(factors.default_factor).cast(joined.schema["raw_emissions_factor"].dataType)
    return joined.withColumns({
        "emissions_factor_gco2_per_kwh": F.coalesce(F.col("raw_emissions_factor"), default),
        "is_emissions_factor_imputed": F.col("raw_emissions_factor").isNull(),
    })


def row_emissions(staging: DataFrame, factors: FactorTable) -> DataFrame:
    """The emissions relation: each staged reading with its factor and CO2.

    ``co2_grams = generation_mw x 1000 x factor`` in exact decimal(30,6).
    The factors are kg per kWh despite their name, so the figures are
    kilogram-scale; :func:`with_factor_set` recomputes with true grams.
    """
    imputed = impute_factors(join_factors(staging, factors), factors)
    co2 = (
        F.col("generation_mw") * F.lit(1000) * F.col("emissions_factor_gco2_per_kwh")
    ).cast(schemas.CO2_TYPE)
    return imputed.withColumn("co2_grams", co2).select(*EMISSIONS_COLUMNS)


def with_factor_set(staging: DataFrame, factors: FactorTable, scale: int = 1) -> DataFrame:
    """The emissions relation with every factor (the default too) times ``scale``.

    ``scale=1000`` turns the kilogram-scale factors into true grams per kWh.
    """
    return row_emissions(staging, factors.scaled(scale))


def unknown_fuel_names(names: DataFrame, factors: FactorTable, column: str) -> DataFrame:
    """Distinct values of ``column`` that match no factor name exactly."""
    known = factors.for_join().select(F.col("fuel_type_name").alias(column))
    return names.select(column).distinct().join(known, column, "left_anti")


def _require_known_fuels(rows: DataFrame, factors: FactorTable, column: str) -> None:
    missing = unknown_fuel_names(rows, factors, column)
    unknown = missing.orderBy(column).collect()
    if unknown:
        names = ", ".join(repr(r[column]) for r in unknown)
        raise UnknownFuelError(f"no emission factor for fuel name(s): {names}")


def strict_emissions(raw: DataFrame, factors: FactorTable) -> DataFrame:
    """Legacy per-reading emissions: ``value x factor`` with no x1000.

    There is no default factor: if any reading's ``type_name`` matches no
    factor name the job fails, naming the unknown fuels, and returns nothing.
    """
    _require_known_fuels(raw, factors, "type_name")
    dim = factors.for_join().select(
        F.col("fuel_type_name").alias("type_name"), "emissions_factor_gco2_per_kwh"
    )
    return raw.join(dim, "type_name", "inner").select(
        "id", "type_name", "value",
        (F.col("value") * F.col("emissions_factor_gco2_per_kwh")).cast("decimal(25,6)")
        .alias("emission"),
    )
