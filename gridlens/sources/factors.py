"""The fuel emission factor table: loading, validation and its default row.

The factor table is a dimension of a dozen rows keyed by the exact fuel name.
It is validated with a single aggregate before use.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import schemas

# Name of the row whose factor is used for fuels the table does not know.
DEFAULT_FUEL = "Other"

# Scaled factors need more digits than stored ones.
SCALED_TYPE = "decimal(18,4)"


class FactorTableError(ValueError):
    """The factor table cannot serve the emissions step."""


@dataclass(frozen=True)
class FactorTable:
    """A validated factor table, its default factor and its row count."""

    df: DataFrame
    default_factor: Decimal
    rows: int

    def for_join(self) -> DataFrame:
        """The table ready to join on ``fuel_type_name``."""
        return self.df

    def scaled(self, scale: int) -> "FactorTable":
        """The same table with every factor multiplied by ``scale`` (exact)."""
        if scale == 1:
            return self
        col = (F.col("emissions_factor_gco2_per_kwh") * F.lit(scale)).cast(SCALED_TYPE)
        return FactorTable(
            self.df.select("fuel_type_name", col.alias("emissions_factor_gco2_per_kwh")),
            (self.default_factor * scale).quantize(Decimal("0.0001")),
            self.rows,
        )


def _typed(factors: DataFrame) -> DataFrame:
    return factors.select(
        F.col("fuel_type_name").cast("string").alias("fuel_type_name"),
        F.col("emissions_factor_gco2_per_kwh").cast(schemas.FACTOR_TYPE)
        .alias("emissions_factor_gco2_per_kwh"),
    )


def unchecked_factors(factors: DataFrame) -> FactorTable:
    """The factor table as it is, for checks that report its faults instead of failing."""
    df = _typed(factors)
    is_default = F.col("fuel_type_name") == F.lit(DEFAULT_FUEL)
    found = df.agg(
        F.count("*"), F.max(F.when(is_default, F.col("emissions_factor_gco2_per_kwh")))
    ).first()
    return FactorTable(df, found[1], int(found[0]))


def load_factors(factors: DataFrame) -> FactorTable:
    """Validate a factor table and return it with its default factor.

    Rejects the table (raises :class:`FactorTableError`) when a name or a
    factor is null, a name occurs twice (exact text), or no row is named
    exactly ``Other``. Zero factors are valid. One aggregate, one small row to
    the driver.
    """
    df = _typed(factors)
    is_default = F.col("fuel_type_name") == F.lit(DEFAULT_FUEL)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fuel_type_name").isNull()).alias("null_names"),
        F.count_if(F.col("emissions_factor_gco2_per_kwh").isNull()).alias("null_factors"),
        F.count_distinct("fuel_type_name").alias("distinct_names"),
        F.count_if(is_default).alias("default_rows"),
        F.max(F.when(is_default, F.col("emissions_factor_gco2_per_kwh"))).alias("default_factor"),
    ).first()
    problems = []
    if stats["null_names"]:
        problems.append(f"{stats['null_names']} null fuel name(s)")
    if stats["null_factors"]:
        problems.append(f"{stats['null_factors']} null factor(s)")
    named = stats["rows"] - stats["null_names"]
    if stats["distinct_names"] != named:
        problems.append(f"{named - stats['distinct_names']} repeated fuel name(s)")
    if stats["default_rows"] == 0:
        problems.append(f"no row named exactly {DEFAULT_FUEL!r}")
    if problems:
        raise FactorTableError("invalid factor table: " + "; ".join(problems))
    return FactorTable(df, stats["default_factor"], int(stats["rows"]))
