"""Inputs that once lost records or gave wrong answers. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridlens import jobs, schemas
from gridlens.functions.columns import parse_period
from gridlens.operators import emissions
from gridlens.operators.staging import stage_generation
from gridlens.session import new_run_dir
from gridlens.sources import landing, tables
from gridlens.sources.factors import load_factors
from gridlens.streaming import refresh as stream
from tests.helpers import shipped_factors

NOON = dt.datetime(2026, 4, 1, 12)
RECORD = {
    "period": "2026-04-01T11", "respondent": "AAA", "respondent-name": 'Unit: 5, "West"', "fueltype": "SUN",
    "type-name": "Solar", "value": 1.5, "value-units": "MW",
}


def _pages(spark, bodies, run_id=900):
    rows = [(run_id, i, NOON, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.LANDING_PAGES)


def _readings(spark, names_and_values):
    rows = [
        (i, NOON, f"R{i}", "An operator", "F", name, Decimal(value), "MW", NOON)
        for i, (name, value) in enumerate(names_and_values)
    ]
    return spark.createDataFrame(rows, schemas.GENERATION_RAW)


def test_numbers_inside_names_leave_a_page_whole(spark):
    body = json.dumps({"response": {"total": 1, "data": [RECORD]}}).replace("1.5", "1.50")
    row = landing.unnest_landing_pages(_pages(spark, [body])).first()
    assert (row["respondent_name"], row["value"]) == ('Unit: 5, "West"', "1.50")


def test_pages_are_one_complete_json_value(spark):
    bodies = ['{"response":{"total":3,"data":[]}} tail', '{"response":{"total":3,"data":{}}}', "[1]", '{"a":', "1},{2", "1],[2"]
    got = landing.parse_pages(_pages(spark, bodies)).orderBy("page_no").collect()
    assert [r["json_ok"] for r in got] == [False, True, True, False, False, False]
    assert not any(r["parse_ok"] for r in got)
    assert got[1]["claimed_total"] == 3


def test_period_ends_where_the_hour_ends(spark):
    df = spark.createDataFrame([("2026-04-01T11",), ("2026-04-01T11\n",)], "p string")
    assert [r[0] for r in df.select(parse_period(F.col("p"))).collect()] == [dt.datetime(2026, 4, 1, 11), None]


def test_emissions_by_hand(spark):
    """2 MW of coal: 2 x 1000 x 0.92; an unknown fuel takes 0.15 and is flagged."""
    factors = load_factors(shipped_factors(spark))
    staged = stage_generation(_readings(spark, [("Coal", "2"), ("coal", "-4"), ("Battery storage", "7")]))
    columns = ["co2_grams", "is_emissions_factor_imputed"]
    got = emissions.row_emissions(staged, factors).orderBy("energy_data_id").select(*columns).collect()
    assert [tuple(r) for r in got] == [(Decimal(1840), False), (Decimal(-600), True), (Decimal(0), False)]
    strict = emissions.strict_emissions(_readings(spark, [("Coal", "2")]), factors)
    assert strict.first()["emission"] == Decimal("1.84")


def test_large_factors_scale(spark):
    table = spark.createDataFrame([("Other", Decimal("450")), ("Coal", Decimal("820"))], schemas.FUEL_FACTORS)
    staged = stage_generation(_readings(spark, [("Coal", "1"), ("x", "1")]))
    got = emissions.with_factor_set(staged, load_factors(table), scale=1000).orderBy("energy_data_id").collect()
    assert [r["co2_grams"] for r in got] == [Decimal(820_000_000), Decimal(450_000_000)]


def test_every_unknown_fuel_is_named(spark):
    raw = _readings(spark, [(f"Fuel {i:03}", "1") for i in range(70)])
    with pytest.raises(emissions.UnknownFuelError, match="Fuel 069"):
        emissions.strict_emissions(raw, load_factors(shipped_factors(spark)))


def test_stream_reads_a_table_of_part_files(spark, small):
    folder = new_run_dir(spark, "t-parts")
    tables.landing_pages(spark, small).repartition(3).write.parquet(f"{folder}/landing_pages.parquet")
    want = sorted(map(tuple, jobs.stream_pull_monitor(spark, small).collect()))
    assert want and sorted(map(tuple, jobs.stream_pull_monitor(spark, folder).collect())) == want


def test_readings_wait_for_their_pull_and_survive_a_new_checkpoint(spark, small):
    factors = load_factors(shipped_factors(spark))
    runs = tables.pull_runs(spark, small)
    logged = runs.filter("outcome = 'ok'").limit(1).withColumn("run_id", F.lit(900).cast("long"))
    state = stream.StreamState(spark, new_run_dir(spark, "t-waiting"))
    stream.initialize(state, _readings(spark, [("Coal", "1")]), factors)
    page = lambda name: _pages(spark, [json.dumps({"response": {"total": 1, "data": [RECORD | {"respondent": name}]}})])
    stream.apply_batch(state, page("AAA"), 0, runs, factors)
    assert stream.stream_raw(state).count() == 1
    # Batch numbers start again with a new checkpoint.
    stream.apply_batch(state, page("BBB"), 0, runs.unionByName(logged), factors)
    assert {r["respondent"] for r in stream.stream_raw(state).collect()} == {"R0", "AAA", "BBB"}
