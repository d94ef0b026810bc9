"""Refreshes: reload a pull and rebuild the marts of touched days, audits, full runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import marts
from gridlens.operators.emissions import row_emissions
from gridlens.operators.staging import stage_generation
from gridlens.plans import loads
from gridlens.plans.publish import Published, publish_marts
from gridlens.plans.store import DateVersionedTable
from gridlens.schemas import BUSINESS_COLUMNS
from gridlens.sources.factors import FactorTable


def hourly_table(spark: SparkSession, root: str, sample: DataFrame) -> DateVersionedTable:
    return DateVersionedTable(spark, f"{root.rstrip('/')}/hourly_intensity", sample.schema,
                              "period_utc")


def hourly_for_days(raw_tbl: DateVersionedTable, factors: FactorTable, days=None) -> DataFrame:
    """Hourly intensity computed from the stored raw table, only for ``days``."""
    raw = loads.current_raw(raw_tbl, days)
    return marts.hourly_intensity(row_emissions(stage_generation(raw), factors))


def refresh_touched_dates(spark: SparkSession, raw: DataFrame, feed: DataFrame,
                          runs: DataFrame, factors: FactorTable, root: str, run_id: int
                          ) -> DataFrame:
    """Load pull ``run_id`` (invalid records set aside), then rebuild its days' marts.

    The raw table and the hourly mart are stored by day. Loading the pull
    rewrites only the raw days its valid records touch; the mart is then
    recomputed from those raw days alone and only those mart days are
    rewritten. Returns the refreshed mart rows of the touched days.
    """
    raw_tbl = loads.bootstrap(loads.raw_table(spark, root), raw)
    full = hourly_for_days(raw_tbl, factors)
    mart = hourly_table(spark, root, full)
    if not mart.commits():
        mart.commit(full, mart.days_in(full), label="initial build")
    report = loads.ingest_pull(raw_tbl, feed, runs, run_id, on_invalid="quarantine",
                               quarantine_dir=f"{root.rstrip('/')}/quarantine")
    touched = next((c["dates"] for c in reversed(raw_tbl.commits())
                    if c["run_id"] == run_id), []) if report.version else []
    if touched:
        mart.commit(hourly_for_days(raw_tbl, factors, touched), touched,
                    label=f"refresh after pull {run_id}", run_id=run_id)
    return mart.read(touched)


@dataclass
class AuditResult:
    rows_before: int
    rows_after: int
    only_before: int
    only_after: int

    @property
    def passed(self) -> bool:
        return self.only_before == 0 and self.only_after == 0


def day_contents(table: DateVersionedTable, version: int) -> DataFrame:
    """Per UTC day of a committed version: its rows, and a hash of what they say in any order.

    Two sums of independent row hashes are as good as a comparison of sorted rows, count
    repeated rows as often as they occur, and combine before the shuffle.
    """
    rows = table.read(version=version).select(*BUSINESS_COLUMNS)
    mark = lambda seed: F.sum(F.xxhash64(F.lit(seed), *BUSINESS_COLUMNS).cast("decimal(38,0)"))
    return rows.groupBy(F.to_date("period").alias("day")).agg(
        F.count("*").alias("rows"), F.struct(mark(0).alias("a"), mark(1).alias("b")).alias("content")
    )


def compare_versions(table: DateVersionedTable, before: int, after: int) -> AuditResult:
    """How the business content of two committed versions differs, with multiplicity.

    Days of equal content are neither copied nor compared row by row.
    """
    old, new = (day_contents(table, v).select("day", F.col("rows").alias(f"rows_{n}"), F.col("content").alias(n))
                for v, n in ((before, "old"), (after, "new")))
    days = old.join(new, "day", "full").select(
        "day", "rows_old", "rows_new", F.col("old").eqNullSafe(F.col("new")).alias("same")
    ).collect()  # one row a day
    changed = [r["day"] for r in days if not r["same"]]
    one, other = (table.read(changed, v).select(*BUSINESS_COLUMNS) for v in (before, after))
    return AuditResult(
        sum(r["rows_old"] or 0 for r in days), sum(r["rows_new"] or 0 for r in days),
        one.exceptAll(other).count() if changed else 0, other.exceptAll(one).count() if changed else 0,
    )


def idempotency_audit(spark: SparkSession, raw: DataFrame, feed: DataFrame, runs: DataFrame,
                      root: str, run_id: int) -> AuditResult:
    """Load a pull, load the same pull again, and compare the table before and after.

    A committed version's files never change, so the version after the first load is the
    snapshot that the second load is held against, over all seven business columns.
    """
    raw_tbl = loads.bootstrap(loads.raw_table(spark, root), raw)
    loads.ingest_pull(raw_tbl, feed, runs, run_id, on_invalid="quarantine")
    before = raw_tbl.commits()[-1]["version"]
    loads.ingest_pull(raw_tbl, feed, runs, run_id, on_invalid="quarantine")
    return compare_versions(raw_tbl, before, raw_tbl.commits()[-1]["version"])


def end_to_end_refresh(spark: SparkSession, raw: DataFrame, feed: DataFrame, runs: DataFrame,
                       factor_df: DataFrame, root: str) -> tuple[loads.ReplayReport, Published]:
    """Replay all archived pulls into the stored raw table, then check and publish."""
    raw_tbl = loads.bootstrap(loads.raw_table(spark, root), raw)
    replay = loads.replay_pulls(raw_tbl, feed, runs)
    loads.write_reports(spark, root, replay.applied + replay.rejected)
    published = publish_marts(spark, loads.current_raw(raw_tbl), factor_df,
                              f"{root.rstrip('/')}/marts")
    return replay, published
