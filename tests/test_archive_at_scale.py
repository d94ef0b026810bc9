"""Long archives: overlapping pulls are combined before the shuffle. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.operators import feed as fd
from gridlens.operators import history
from gridlens.plans import loads
from gridlens.session import new_run_dir

START = dt.datetime(2026, 4, 1)


def _log(spark, pulls, bad=()):
    rows = [(i, START + dt.timedelta(hours=i // 2), START, START, 100, "schedule", "http_error" if i in bad else "ok", None)
            for i in pulls]
    return spark.createDataFrame(rows + rows[:1], schemas.PULL_RUNS)  # one pull is logged twice


def _record(run, page, row, hour, value, name="Coal", respondent="AAA"):
    return (run, page, row, hour, respondent, "An operator", "COL", name, value, "MW")


@pytest.fixture
def archive(spark):
    """Two pulls start at the same time each; values return, repeat within a pull and fail validation."""
    rows = [_record(run, 0, 0, "2026-04-01T01", "5") for run in range(1, 9)]
    for run, value in enumerate(["7", "8", "7", "7.00", "x", "8", "9"], 1):
        rows.append(_record(run, 0, 1, "2026-04-01T02", value))
    rows += [_record(3, 1, 0, "2026-04-01T03", "1"), _record(3, 0, 5, "2026-04-01T03", "2"), _record(3, 1, 1, "2026-04-01T03", "1")]
    rows += [_record(2, 0, 9, "2026-04-01T04", "4", "Gas"), _record(8, 0, 9, "2026-04-01T04", "4"), _record(9, 0, 0, None, "4")]
    return spark.createDataFrame(rows, schemas.FEED_RECORDS), _log(spark, range(1, 10), bad=[8])


def test_repeats_are_found_without_a_row_per_pull(spark, archive):
    feed, _ = archive
    # Run ids far apart and a key of nulls: pulls keep apart, nulls group together.
    far = [(run, 0, row, None, "AAA", "n", "COL", "Coal", "1", "MW") for run, row in [(1, 50), (513, 50), (514, 1), (514, 2)]]
    feed = feed.union(spark.createDataFrame(far, schemas.FEED_RECORDS))
    got = {tuple(r) for r in fd.duplicate_keys_in_run(feed).collect()}
    assert got == {(3, "2026-04-01T03", "AAA", "COL", 3, False), (514, None, "AAA", "COL", 2, True)}
    keys = {r["period"] for r in fd.repeated_keys(feed).collect()}
    assert keys == {"2026-04-01T03", None}


def test_histories_from_spells_equal_those_record_by_record(spark, archive):
    feed, runs = archive
    rows = lambda df: sorted(map(tuple, df.collect()))
    got = history.revision_history(feed, runs)
    assert rows(got) == rows(history.followed_revisions(feed, runs))
    # 7, 8, 7, 7.00, (x), 8, 9: three values, four changes.
    assert [tuple(r)[3:] for r in got.where(F.hour("period") == 2).collect()] == [(6, 3, Decimal(7), Decimal(9), 4)]
    old = [(1, START + dt.timedelta(hours=1), "AAA", "An operator", "COL", "Coal", Decimal(6), "MW", START)]
    raw = spark.createDataFrame(old, schemas.GENERATION_RAW)
    summary = history.run_change_summary(raw, feed, runs)
    assert rows(summary) == rows(history.followed_changes(raw, feed, runs))
    first = summary.where("run_id = 1").first()
    assert (first["records"], first["inserted"], first["updated"], first["unchanged"]) == (2, 1, 1, 0)
    # Only the returning and the repeated key need their records followed.
    assert {r["period"][-2:] for r in history.spells(feed, runs, ["value"])[1].collect()} == {"02", "03"}


def test_replay_rewrites_each_day_once_and_keeps_every_version(spark, archive):
    feed, runs = archive
    rows = lambda df: sorted(map(tuple, df.select(*schemas.RAW_COLUMNS).collect()))
    old = [(i, START + dt.timedelta(hours=h), "AAA", "An operator", "COL", "Coal", Decimal(v), "MW", START) for i, h, v in [(1, 1, 5), (2, 9, 6)]]
    raw = spark.createDataFrame(old, schemas.GENERATION_RAW)
    table, single = (loads.bootstrap(loads.raw_table(spark, new_run_dir(spark, "t-turns")), raw) for _ in range(2))
    report = loads.replay_pulls(table, feed, runs)
    assert [r.run_id for r in report.applied] == [1, 2, 3, 4, 6, 7] and [r.run_id for r in report.rejected] == [5, 9]
    for done in report.applied:
        version = loads.ingest_pull(single, feed, runs, done.run_id).version
        assert rows(table.read(version=done.version)) == rows(single.read(version=version))
    assert sorted(map(str, table.read().collect())) == sorted(map(str, single.read().collect()))
    assert sum(len(c["dates"]) for c in table.commits()[1:]) == 1  # one day, however many pulls touch it
    day = table.days_in(raw)
    assert rows(table.read(day, report.applied[2].version)) == rows(table.read(version=report.applied[2].version))
    again = loads.raw_table(spark, table.root.rsplit("/", 1)[0])
    assert loads.replay_pulls(again, feed, runs).applied == [] and rows(again.read()) == rows(single.read())


def test_replay_puts_late_pulls_behind_newer_ones(spark, archive):
    feed, runs = archive
    raw = spark.createDataFrame([], schemas.GENERATION_RAW)
    tables = [loads.bootstrap(loads.raw_table(spark, new_run_dir(spark, "t-late")), raw) for _ in range(2)]
    loads.replay_pulls(tables[0], feed.where("run_id IN (3, 4)"), runs)
    late = loads.replay_pulls(tables[0], feed, runs)
    loads.replay_pulls(tables[1], feed, runs)
    assert [r.run_id for r in late.applied] == [1, 2, 6, 7] and late.skipped_as_applied == [3, 4]
    one, other = (sorted(map(str, t.read().drop("id").collect())) for t in tables)
    assert one == other
