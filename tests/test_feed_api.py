"""The API connector against a made-up service: slicing, paging, text values."""

from __future__ import annotations

import tempfile

import pytest

from gridlens.sources.feed_api import read_feed_api, time_slices


def test_time_slices_cover_range_once():
    slices = time_slices("2026-01-01T00", "2026-01-03T05", 24)
    assert [(s.start, s.end) for s in slices] == [
        ("2026-01-01T00", "2026-01-01T23"), ("2026-01-02T00", "2026-01-02T23"),
        ("2026-01-03T00", "2026-01-03T05"),
    ]


def test_reads_every_record_once_in_parallel_slices(spark):
    log = tempfile.mktemp(prefix="feed-log-")
    df = read_feed_api(spark, "2026-01-01T00", "2026-01-02T23", slice_hours=12, page_size=5,
                       fetcher="tests.fake_feed:fetch", url=f"fake;log={log};")
    rows = df.collect()
    assert len(rows) == 48 * 8
    keys = {(r["period"], r["respondent"], r["fueltype"]) for r in rows}
    assert len(keys) == len(rows)
    assert df.rdd.getNumPartitions() == 4
    values = {r["fueltype"]: r["value"] for r in rows}
    assert values == {"COL": "612", "NG": "1.50", "SUN": None, "WAT": "0"}


@pytest.mark.parametrize("records,requests", [(0, 1), (3, 2), (4, 3)])
def test_page_size_two_requests(spark, records, requests):
    log = tempfile.mktemp(prefix="feed-log-")
    df = read_feed_api(spark, "2026-01-01T00", "2026-01-01T00", page_size=2,
                       fetcher="tests.fake_feed:fetch",
                       url=f"fake;per_hour={records};log={log};")
    assert df.count() == records
    with open(log) as fh:
        assert len(fh.read().splitlines()) == requests
