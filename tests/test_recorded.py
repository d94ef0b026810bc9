"""Recorded service answers and faulty factor tables. All values are made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from gridlens import jobs, schemas
from gridlens.plans import publish
from gridlens.session import new_run_dir
from gridlens.sources import recorded, tables


def _page(*values):
    return json.dumps({"response": {"total": "9", "data": [
        {"period": "2026-04-01T11", "respondent": "AAA", "respondent-name": 'A: 5, "B"', "value": v} for v in values
    ]}})


def test_only_complete_reads_give_records(spark):
    a, b = "2026-04-01T00", "2026-04-02T00"
    rows = [
        (1, a, a, 0, 2, 200, _page(1.5, 2)), (1, a, a, 2, 2, 200, _page(3)), (1, b, b, 0, 2, 200, _page()),
        (2, a, a, 0, 2, 200, _page(1, 2)), (2, a, a, 2, 2, 500, '{"error": "no"}'), (2, b, b, 0, 2, 200, _page(4)),
        (3, a, a, 0, 2, None, None),
        (4, a, a, 0, 2, 200, _page(1, 2)),  # stops at a full page
        (5, a, a, 0, 2, 200, _page(1, 2)), (5, a, a, 4, 2, 200, _page(5)),  # lacks a page
        (6, a, a, 0, 2, 200, _page(1)[:-3]),
    ]
    responses = spark.createDataFrame(rows, schemas.API_RESPONSES)
    outcomes = {r["read_id"]: tuple(r)[1:] for r in recorded.read_outcomes(responses).collect()}
    assert outcomes == {
        1: (3, 0, 3, True), 2: (3, 1, 3, False), 3: (1, 1, 0, False),
        4: (1, 0, 2, False), 5: (2, 0, 3, False), 6: (1, 1, 0, False),
    }
    found = recorded.complete_reads(responses).orderBy("row_no").collect()
    assert [(r["read_id"], r["row_no"], r["value"], r["respondent_name"]) for r in found] == [
        (1, 0, "1.5", 'A: 5, "B"'), (1, 1, "2", 'A: 5, "B"'), (1, 2, "3", 'A: 5, "B"'),
    ]
    assert recorded.complete_reads(responses.limit(0)).count() == 0


def test_faulty_factors_are_reported_and_block_publishing(spark, small, tmp_path):
    rows = [("Other", Decimal("0.5")), ("Solar", None), ("Wind", Decimal("0")), ("Wind", Decimal("0")), (None, Decimal("1"))]
    spark.createDataFrame(rows, schemas.FUEL_FACTORS).write.parquet(f"{tmp_path}/fuel_factors.parquet")
    tables.generation_raw(spark, small).write.parquet(f"{tmp_path}/generation_raw.parquet")
    report = {(r["check_name"], r["columns"]): (r["failures"], r["status"])
              for r in jobs.quality_report(spark, str(tmp_path)).collect() if r["relation"] == "factors"}
    assert report == {
        ("unique", "fuel_type_name"): (1, "fail"), ("not_null", "fuel_type_name"): (1, "fail"),
        ("not_null", "emissions_factor_gco2_per_kwh"): (1, "fail"),
    }
    with pytest.raises(publish.PublishBlocked, match="factors.not_null"):
        publish.publish_marts(spark, tables.generation_raw(spark, small), tables.fuel_factors(spark, str(tmp_path)),
                              new_run_dir(spark, "blocked"))
