"""Reads of the data service carried through to the raw table. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from gridlens import jobs, schemas
from gridlens.plans import loads
from gridlens.plans.service_reads import load_service_reads
from gridlens.session import new_run_dir

DAY = "2026-04-01"


def _page(*records):
    return json.dumps({"response": {"total": "9", "data": [
        {"period": f"{DAY}T{hour:02}", "respondent": name, "respondent-name": name, "fueltype": "COL",
         "type-name": "Coal", "value": value, "value-units": "MW"} for hour, name, value in records
    ]}})


def test_complete_reads_are_merged_in_order(spark):
    late, early = f"{DAY}T23", f"{DAY}T20"
    responses = spark.createDataFrame([
        # Read 9 ends earlier than read 2, so read 2 has the last word on A and C.
        (2, f"{DAY}T00", f"{DAY}T11", 0, 2, 200, _page((1, "A", 5), (2, "C", 7))),
        (2, f"{DAY}T00", f"{DAY}T11", 2, 2, 200, _page((3, "K", "n/a"))),
        (2, f"{DAY}T12", late, 0, 2, 200, _page((2, "C", 8))),
        (9, f"{DAY}T00", early, 0, 2, 200, _page((1, "A", 4), (1, "B", 3))),
        (9, f"{DAY}T00", early, 2, 2, 200, _page()),
        (3, f"{DAY}T00", late, 0, 2, 200, _page((1, "A", 99), (1, "D", 99))), (3, f"{DAY}T00", late, 2, 2, 500, "{}"),
        (4, f"{DAY}T00", late, 0, 2, 200, _page((1, "A", 98))), (4, f"{DAY}T00", late, 2, 2, 200, _page((1, "E", 98))),
    ], schemas.API_RESPONSES)
    hour = dt.datetime(2026, 4, 1, 1)
    raw = spark.createDataFrame([(7, hour, "A", "old", "COL", "Coal", Decimal(1), "MW", hour)], schemas.GENERATION_RAW)
    root = new_run_dir(spark, "t-reads")
    table = loads.bootstrap(loads.raw_table(spark, root), raw)
    outcomes = {r.read_id: r.complete for r in load_service_reads(table, responses, root).collect()}
    assert outcomes == {2: True, 9: True, 3: False, 4: False}
    rows = loads.current_raw(table).collect()
    got = {r.respondent: (int(r.value), r.created_at.hour) for r in rows}
    assert got == {"A": (5, 1), "B": (3, 20), "C": (8, 23)}
    ids = {r.respondent: r.id for r in rows}
    assert ids["A"] == 7 and len(set(ids.values())) == 3

    loads_kept = f"{root}/load=*"
    bad = spark.read.parquet(f"{loads_kept}/quarantine").collect()
    assert [(r.run_id, r.value, r.respondent) for r in bad] == [(2, "n/a", "K")]
    reports = {r.read_id: (r.row_count, r.window_start.hour, r.window_end.hour) for r in spark.read.parquet(f"{loads_kept}/read_reports").collect()}
    assert reports == {2: (4, 0, 23), 9: (2, 0, 20)}
    archived = spark.read.json(f"{loads_kept}/archive")
    assert archived.count() == 5 and archived.filter("req_offset = 0 AND req_length = 2").count() == 3

    load_service_reads(table, responses, root)
    assert sorted(map(tuple, loads.current_raw(table).collect())) == sorted(map(tuple, rows))


def test_recorded_reads_of_a_folder(spark, small):
    loaded = jobs.load_service_reads(spark, small)
    assert loaded.select(*schemas.READING_KEY).distinct().count() == loaded.count() == loaded.select("id").distinct().count()
