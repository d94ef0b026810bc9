"""Power that flows between operators: energy balances and consumption intensity."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MW_SUM = "decimal(25,2)"


def energy_balance(raw: DataFrame, demand: DataFrame, interchange: DataFrame) -> DataFrame:
    """Per operator and hour of known demand: generation less demand and net exports.

    Demand is known when every area that the operator has anywhere in ``demand``
    reported that hour. A negative ``imbalance_mw`` points to missing generation.
    Hours without readings or without flows count 0 for them.

    The three tables are stacked and summed together, so they share one shuffle.
    """
    nothing = F.lit(None).cast("decimal(15,2)")

    def part(df: DataFrame, operator: str, **amounts) -> DataFrame:
        return df.select("period", F.col(operator).alias("respondent"), *[
            amounts.get(name, nothing).cast("decimal(15,2)").alias(name)
            for name in ("generated", "used", "sent", "received")
        ])

    hours = (
        part(raw, "respondent", generated=F.col("value"))
        .unionByName(part(demand, "respondent", used=F.col("demand_mw")))
        .unionByName(part(interchange, "from_respondent", sent=F.col("flow_mw")))
        .unionByName(part(interchange, "to_respondent", received=F.col("flow_mw")))
        .groupBy("period", "respondent")
        .agg(F.count("used").alias("reported"),
             *[F.sum(c).alias(c) for c in ("generated", "used", "sent", "received")])
    )
    areas = demand.groupBy("respondent").agg(F.count_distinct("area").alias("areas"))

    def total(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(MW_SUM)

    known = hours.join(areas, "respondent").where(F.col("reported") == F.col("areas")).select(
        "period", "respondent",
        total("generated").alias("generation_mw"),
        total("used").alias("demand_mw"),
        (total("sent") - total("received")).cast(MW_SUM).alias("net_export_mw"),
    )
    gap = F.col("generation_mw") - F.col("demand_mw") - F.col("net_export_mw")
    return known.withColumn("imbalance_mw", gap.cast("decimal(28,2)"))


def _mix_hour(hour: pd.DataFrame) -> pd.DataFrame:
    """Consumption intensities of one hour, from its production and flows.

    Rows without a sender are an operator's own production; the others are flows.
    """
    own, flows = hour[hour["sender"].isna()], hour[hour["sender"].notna()]
    names = pd.Index(pd.concat([hour["respondent"], flows["sender"]]).unique())
    source, target = names.get_indexer(flows["sender"]), names.get_indexer(flows["respondent"])
    produced, co2 = np.zeros(len(names)), np.zeros(len(names))
    at = names.get_indexer(own["respondent"])
    produced[at], co2[at] = own["cents"] / 100, own["co2"]

    reached = produced > 0
    while (fresh := target[reached[source] & ~reached[target]]).size:
        reached[fresh] = True
    live = reached[source]
    source, target, cents = source[live], target[live], flows["cents"].to_numpy()[live]
    imported = np.zeros(len(names), np.int64)
    np.add.at(imported, target, cents)

    # Only operators that import depend on others; the rest have the intensity they produce.
    intensity = np.divide(co2, 1000 * produced, out=np.full(len(names), np.nan), where=produced > 0)
    buyers = np.flatnonzero(imported)
    place = np.full(len(names), -1)
    place[buyers] = np.arange(len(buyers))
    system = np.diag(produced[buyers] + imported[buyers] / 100)
    known = co2[buyers] / 1000
    mixed = place[source] >= 0
    np.add.at(system, (place[target[mixed]], place[source[mixed]]), -cents[mixed] / 100)
    np.add.at(known, place[target[~mixed]], cents[~mixed] / 100 * intensity[source[~mixed]])
    consumed = intensity.copy()
    consumed[buyers] = np.linalg.solve(system, known)
    return pd.DataFrame({
        "period_utc": hour["period_utc"].iloc[0], "respondent": names, "consumed": consumed,
        "produced": intensity, "imported": imported,
    })[reached]


def consumption_intensity(emissions: DataFrame, interchange: DataFrame) -> DataFrame:
    """Carbon intensity of the power each operator uses per hour, imports included.

    Own and imported power mix fully, so an operator exports at the intensity it
    consumes. Flows may form loops; all intensities of an hour are therefore solved
    together, as linear equations over the operators that import in that hour. Hours
    are independent tasks, and a task holds one row per operator and tie, not readings.
    Operators that no generation reaches have no row, and their flows don't count.
    """
    cents = "cast({} * 100 as bigint)"
    own = emissions.groupBy("period_utc", "respondent").agg(
        F.sum("generation_mw").alias("mw"), F.sum("co2_grams").cast("double").alias("co2")
    ).where("mw > 0").select(
        "period_utc", F.lit(None).cast("string").alias("sender"), "respondent",
        F.expr(cents.format("mw")).alias("cents"), "co2",
    )
    flows = interchange.where("flow_mw > 0 AND from_respondent <> to_respondent").select(
        F.col("period").alias("period_utc"), F.col("from_respondent").alias("sender"),
        F.col("to_respondent").alias("respondent"), F.expr(cents.format("flow_mw")).alias("cents"),
        F.lit(0.0).alias("co2"),
    )
    solved = own.unionByName(flows).groupBy("period_utc").applyInPandas(
        _mix_hour,
        "period_utc timestamp_ntz, respondent string, consumed double, produced double, imported bigint",
    )
    return solved.select(
        "period_utc", "respondent", F.col("consumed").alias("consumption_intensity_g_per_kwh"),
        F.nanvl("produced", F.lit(None).cast("double")).alias("production_intensity_g_per_kwh"),
        (F.col("imported").cast("decimal(19,0)") / 100).cast(MW_SUM).alias("imported_mw"),
    )


def demand_footprint(consumption: DataFrame, demand: DataFrame) -> DataFrame:
    """Energy and CO2 that each area uses per UTC day, at its operator's consumption intensity.

    ``consumption`` is the result of :func:`consumption_intensity`. Hours without metered demand
    or without an intensity are not estimated; ``hours_counted`` says how many count, and both
    sums are null on a day without any.
    """
    intensity = F.col("consumption_intensity_g_per_kwh")
    hours = demand.join(
        consumption.select(F.col("period_utc").alias("period"), "respondent", intensity), ["period", "respondent"], "left"
    )
    used = F.when(intensity.isNotNull(), F.col("demand_mw"))
    return hours.groupBy("respondent", "area", F.to_date("period").alias("day")).agg(
        F.count(used).alias("hours_counted"), F.sum(used).cast(MW_SUM).alias("demand_mwh"),
        F.sum(used.cast("double") * 1000 * intensity).alias("co2_grams"),
    )
