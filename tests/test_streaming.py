"""The landed-page stream equals the batch result, whatever the batch split."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.operators.emissions import row_emissions
from gridlens.operators.staging import stage_generation
from gridlens.session import new_run_dir
from gridlens.sources import tables
from gridlens.sources.factors import load_factors
from gridlens.streaming import refresh as stream
from tests.helpers import shipped_factors


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _page(spark, run_id, *readings):
    """A landed page with (hour, operator, MW) readings of coal, made up for the tests."""
    data = [
        {"period": hour, "respondent": name, "respondent-name": name, "fueltype": "COL", "type-name": "Coal",
         "value": mw, "value-units": "MW"} for hour, name, mw in readings
    ]
    body = json.dumps({"response": {"total": len(data), "data": data}})
    return spark.createDataFrame([(run_id, 0, None, body)], schemas.LANDING_PAGES)


def _log(spark, *runs):
    rows = [(r, dt.datetime(2026, 3, r), None, None, 10, "manual", outcome, None) for r, outcome in runs]
    return spark.createDataFrame(rows, schemas.PULL_RUNS)


def _start(spark, name):
    state = stream.StreamState(spark, new_run_dir(spark, name))
    factors = load_factors(shipped_factors(spark))
    stream.initialize(state, spark.createDataFrame([], schemas.GENERATION_RAW), factors)
    return state, factors


def test_untouched_hours_of_a_touched_day_keep_their_rows(spark):
    state, factors = _start(spark, "t-hours")
    runs = _log(spark, (1, "ok"), (2, "ok"))
    stream.apply_batch(state, _page(spark, 1, ("2026-03-01T05", "A", 10), ("2026-03-01T06", "A", 20)), 0, runs, factors)
    # A mark in the stored mart shows whether its rows are computed anew.
    for name in stream.MART_BUILDERS:
        table = state.tables[name]
        table.commit(table.read().withColumn("respondent_name", F.lit("marked")), table.days_in(table.read()), "mark")
    stream.apply_batch(state, _page(spark, 2, ("2026-03-01T06", "A", 30), ("2026-03-01T07", "B", 1)), 1, runs, factors)
    for name in stream.MART_BUILDERS:
        got = {(r.period_utc.hour, r.respondent, r.respondent_name) for r in stream.stream_mart(state, name, factors).collect()}
        assert got == {(5, "A", "marked"), (6, "A", "A"), (7, "B", "B")}
    mart = stream.stream_mart(state, "hourly_intensity", factors)
    assert {r.period_utc.hour: int(r.total_generation_mw) for r in mart.collect()} == {5: 10, 6: 30, 7: 1}


def test_pull_logged_late_is_merged_once_without_a_new_page(spark):
    state, factors = _start(spark, "t-late")
    pages = new_run_dir(spark, "t-late-pages")
    log = [_log(spark, (2, "ok"))]

    def run():
        stream.run_stream(spark, state, stream.read_landing_stream(spark, pages), lambda: log[0], factors,
                          spark.createDataFrame([], schemas.GENERATION_RAW))
        return {r.respondent for r in stream.stream_raw(state).collect()}

    early = _page(spark, 1, ("2026-03-01T05", "A", 10)).union(_page(spark, 3, ("2026-03-02T05", "X", 1)))
    early.write.mode("append").parquet(pages)
    assert run() == set()
    log[0] = _log(spark, (1, "ok"), (2, "ok"), (3, "http_error"))
    assert run() == {"A"}  # no page has landed since; the failed pull's reading is let go
    commits = len(state.raw.commits())
    assert run() == {"A"} and len(state.raw.commits()) == commits
    _page(spark, 2, ("2026-03-09T05", "B", 5)).write.mode("append").parquet(pages)
    assert run() == {"A", "B"}
    assert [d.day for d in state.raw.commits()[-1]["dates"]] == [9]  # the late pull's day is left alone
    assert stream.stream_mart(state, "hourly_intensity", factors).count() == 2
