"""Upserts, loads, replays, audits and refreshes: their defining properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.operators import feed_sql as fq
from gridlens.operators import marts
from gridlens.operators.emissions import row_emissions
from gridlens.operators.staging import stage_generation
from gridlens.plans import loads, publish, refresh
from gridlens.schemas import READING_KEY
from gridlens.session import new_run_dir
from gridlens.sources import tables
from gridlens.sources.factors import load_factors
from tests.helpers import assert_same_rows, duck

NO_ID = ["period", "respondent", "respondent_name", "fueltype", "type_name", "value",
         "value_units", "created_at"]


def _inputs(spark, folder):
    return (tables.generation_raw(spark, folder), tables.feed_records(spark, folder),
            tables.pull_runs(spark, folder))


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_upsert_matches_sql_and_keeps_ids(spark, data_root, which):
    folder = f"{data_root}/{'sf0.01' if which == 'medium' else 'odd'}"
    out = jobs.upsert_generation(spark, folder)
    assert_same_rows(out.select(*NO_ID), duck(folder, fq.UPSERT_WITHOUT_ID_SQL))
    assert out.select("id").distinct().count() == out.count()
    assert out.where(F.col("id").isNull()).count() == 0
    raw = tables.generation_raw(spark, folder)
    moved = out.join(raw.select(*READING_KEY, F.col("id").alias("old")), READING_KEY).where(
        F.col("id") != F.col("old")
    )
    assert moved.count() == 0


def test_stamp_identity(spark, medium):
    out = jobs.stamp_identity(spark, medium)
    assert_same_rows(out.select("period", "respondent", "fueltype", "created_at"),
                     duck(medium, fq.STAMP_IDENTITY_WITHOUT_ID_SQL))
    raw_ids = tables.generation_raw(spark, medium).select("id")
    assert out.join(raw_ids, "id", "left_semi").count() == 0
    assert out.select("id").distinct().count() == out.count()
    again = jobs.stamp_identity(spark, medium)
    assert out.exceptAll(again).count() == 0


def test_raw_as_of_last_run_equals_full_upsert(spark, small):
    last = loads.archived_ok_pulls(*_inputs(spark, small)[1:])[-1]
    a = jobs.raw_as_of_run(spark, small, last).select(*NO_ID)
    b = jobs.upsert_generation(spark, small).select(*NO_ID)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_idempotency_audit_passes(spark, small):
    row = jobs.idempotency_audit(spark, small).first()
    assert row["passed"] and row["only_before"] == 0 and row["only_after"] == 0
    assert row["rows_before"] == row["rows_after"] > 0


def test_publish_blocks_on_error_check(spark, small):
    raw = tables.generation_raw(spark, small)
    doubled = raw.unionByName(raw.limit(3))
    root = new_run_dir(spark, "t-publish")
    with pytest.raises(publish.PublishBlocked):
        publish.publish_marts(spark, doubled, tables.fuel_factors(spark, small), root)
    t = publish._table(spark, root, "hourly_intensity", raw)
    assert t.commits() == []


def test_publish_and_end_to_end(spark, small):
    got = jobs.publish_marts(spark, small)
    want = jobs.hourly_intensity(spark, small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    raw, feed, runs = _inputs(spark, small)
    replay, published = refresh.end_to_end_refresh(
        spark, raw, feed, runs, tables.fuel_factors(spark, small),
        new_run_dir(spark, "t-e2e"),
    )
    factors = load_factors(tables.fuel_factors(spark, small))
    replayed = loads.current_raw(loads.raw_table(spark, published.tables["staging"].root
                                                 .rsplit("/marts", 1)[0]))
    want = marts.hourly_intensity(row_emissions(stage_generation(replayed), factors))
    got = published.read("hourly_intensity")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_grouped_replay_equals_one_pull_per_commit(spark, medium):
    raw, feed, runs = _inputs(spark, medium)
    one = loads.bootstrap(loads.raw_table(spark, new_run_dir(spark, "t-one")), raw)
    loads.replay_pulls(one, feed, runs)
    grouped = loads.bootstrap(loads.raw_table(spark, new_run_dir(spark, "t-grouped")), raw)
    loads.replay_pulls(grouped, feed, runs, pulls_per_commit=3)
    a = loads.current_raw(one).select(*NO_ID)
    b = loads.current_raw(grouped).select(*NO_ID)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert loads.replay_pulls(grouped, feed, runs).applied == []
    assert any(c["run_ids"] and len(c["run_ids"]) > 1 for c in grouped.commits())
