"""Balances, consumption intensity and filled series, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from gridlens import jobs, schemas
from gridlens.operators import balance, series

NOON = dt.datetime(2026, 4, 1, 12)
EMISSIONS = "period_utc timestamp_ntz, respondent string, generation_mw decimal(15,2), co2_grams decimal(30,6)"


def _raw(spark, rows):
    return spark.createDataFrame(
        [(i, NOON + dt.timedelta(hours=h), r, f"{r} {h}", "SUN", "Solar", Decimal(v), "MW", NOON)
         for i, (r, h, v) in enumerate(rows)],
        schemas.GENERATION_RAW,
    )


def _flows(spark, rows):
    return spark.createDataFrame([(NOON, a, b, Decimal(v)) for a, b, v in rows], schemas.GRID_INTERCHANGE)


def test_missing_hours_lie_on_a_line(spark):
    got = series.fill_missing_readings(_raw(spark, [("A", 1, 10), ("A", 4, 40), ("B", 0, -5)]))
    rows = [(r.respondent, r.period.hour - 12, r.respondent_name, r.generation_mw, r.is_filled, r.gap_hours)
            for r in got.orderBy("respondent", "period").collect()]
    assert rows == [
        ("A", 1, "A 1", 10.0, False, 0), ("A", 2, "A 1", 20.0, True, 2), ("A", 3, "A 1", 30.0, True, 2),
        ("A", 4, "A 4", 40.0, False, 0), ("B", 0, "B 0", -5.0, False, 0),
    ]


def test_balance_needs_the_demand_of_every_area(spark):
    later = NOON + dt.timedelta(hours=1)
    demand = spark.createDataFrame(
        [(NOON, "A", "North", Decimal(60)), (NOON, "A", "South", Decimal(20)), (later, "A", "North", Decimal(1)),
         (NOON, "B", "all", None), (NOON, "C", "all", Decimal(7))],
        schemas.GRID_DEMAND,
    )
    got = balance.energy_balance(
        _raw(spark, [("A", 0, 70), ("A", 0, 30), ("A", 1, 5), ("B", 0, 9)]), demand,
        _flows(spark, [("A", "B", 25), ("C", "A", 10)]),
    )
    assert [tuple(r)[1:] for r in got.orderBy("respondent").collect()] == [
        ("A", 100, 80, 15, 5), ("C", 0, 7, 10, -17),
    ]


def test_imports_carry_their_senders_intensity(spark):
    made = spark.createDataFrame(
        [(NOON, "A", Decimal(100), Decimal(50_000)), (NOON, "B", Decimal(100), Decimal(0)),
         (NOON, "D", Decimal(-5), Decimal(-9))],
        EMISSIONS,
    )
    # A and B send each other power over C; D has no production; X and Y have none to send.
    flows = _flows(spark, [("A", "B", 100), ("B", "C", 50), ("C", "A", 50), ("C", "D", 10), ("X", "Y", 5),
                           ("X", "A", 5), ("A", "A", 99)])
    got = {r.respondent: r for r in balance.consumption_intensity(made, flows).collect()}
    # a * 150 = 50 + 50 c, b * 200 = 100 a, c = b: a = 0.4, b = 0.2
    want = {"A": (0.4, 0.5, 50), "B": (0.2, 0.0, 100), "C": (0.2, None, 50), "D": (0.2, None, 10)}
    assert set(got) == set(want)
    for name, (used, produced, imported) in want.items():
        row = got[name]
        assert row.consumption_intensity_g_per_kwh == pytest.approx(used)
        assert row.production_intensity_g_per_kwh == (produced if produced is None else pytest.approx(produced))
        assert row.imported_mw == imported


def test_operators_without_imports_use_what_they_produce(spark, small):
    rows = jobs.consumption_intensity(spark, small).toPandas()
    assert len(rows) and rows["consumption_intensity_g_per_kwh"].notna().all()
    alone = rows[(rows["imported_mw"] == 0)]
    assert (alone["consumption_intensity_g_per_kwh"] == alone["production_intensity_g_per_kwh"]).all()


def test_footprint_counts_hours_with_demand_and_intensity(spark):
    used = spark.createDataFrame(
        [(NOON, "A", 0.5), (NOON + dt.timedelta(hours=1), "A", 0.25), (NOON, "B", 0.1)],
        "period_utc timestamp_ntz, respondent string, consumption_intensity_g_per_kwh double",
    )
    hour = lambda n: NOON + dt.timedelta(hours=n)
    demand = spark.createDataFrame(
        [(NOON, "A", "North", Decimal(10)), (hour(1), "A", "North", Decimal(-4)), (hour(2), "A", "North", Decimal(99)),
         (NOON, "A", "South", None), (hour(24), "A", "North", Decimal(5)), (NOON, "a", "North", Decimal(5))],
        schemas.GRID_DEMAND,
    )
    got = {(r.respondent, r.area, r.day - NOON.date()): tuple(r)[3:] for r in balance.demand_footprint(used, demand).collect()}
    day = dt.timedelta(days=1)
    assert got == {
        ("A", "North", 0 * day): (2, 6, 4000.0), ("A", "South", 0 * day): (0, None, None),
        ("A", "North", day): (0, None, None), ("a", "North", 0 * day): (0, None, None),
    }
