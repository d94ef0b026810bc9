"""Publishing the marts: build, check, and write only when no error check fails."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import marts, quality
from gridlens.operators.emissions import row_emissions
from gridlens.operators.staging import stage_generation
from gridlens.plans.store import DateVersionedTable
from gridlens.sources.factors import load_factors, unchecked_factors


class PublishBlocked(RuntimeError):
    """An error-severity data check failed; nothing was published."""

    def __init__(self, failures: list):
        lines = ", ".join(f"{r['relation']}.{r['check_name']}({r['columns']})={r['failures']}"
                          for r in failures)
        super().__init__(f"publishing blocked by failed checks: {lines}")
        self.failures = failures


@dataclass
class Published:
    """The published relations, each a committed date-partitioned table."""

    tables: dict[str, DateVersionedTable]
    report: list

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()


def _table(spark: SparkSession, root: str, name: str, df: DataFrame) -> DateVersionedTable:
    return DateVersionedTable(spark, f"{root.rstrip('/')}/{name}", df.schema, "period_utc")


def publish_marts(spark: SparkSession, raw: DataFrame, factor_df: DataFrame, root: str
                  ) -> Published:
    """Build staging, emissions, hourly, daily rollup and fuel mix; check; publish.

    The declared checks run first; when an error-severity check fails,
    :class:`PublishBlocked` is raised and nothing is written (warnings do
    not block). The marts are then built from the written emissions table,
    so the raw scan and factor join run once for all three marts.
    """
    staging = stage_generation(raw)
    as_given = row_emissions(staging, unchecked_factors(factor_df))
    report = quality.quality_report(raw, factor_df, staging, as_given).collect()
    blocking = [r for r in report if r["severity"] == quality.ERROR and r["failures"] > 0]
    if blocking:
        raise PublishBlocked(blocking)
    emissions = row_emissions(staging, load_factors(factor_df))
    tables: dict[str, DateVersionedTable] = {}
    st = _table(spark, root, "staging", staging)
    days = st.days_in(staging)
    st.commit(staging, days, label="publish")
    tables["staging"] = st
    et = _table(spark, root, "emissions", emissions)
    et.commit(emissions, days, label="publish")
    tables["emissions"] = et
    stored = et.read()
    for name, build in (("hourly_intensity", marts.hourly_intensity),
                        ("daily_rollup", marts.daily_rollup),
                        ("fuel_mix", marts.fuel_mix)):
        df = build(stored)
        t = _table(spark, root, name, df)
        t.commit(df, days, label="publish")
        tables[name] = t
    return Published(tables, report)
