"""Archive, check, slice and trend queries against independent DuckDB statements.

Each case runs on the medium tables and on the odd tables, which carry
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from gridlens import jobs
from gridlens.operators import feed_sql as fq
from gridlens.operators import quality_sql as qq
from gridlens.operators import trends_sql as tq
from tests.helpers import assert_same_rows, duck

CASES = [
    ("normalize_feed_records", fq.NORMALIZE_FEED_RECORDS_SQL),
    ("validate_feed_records", fq.VALIDATE_FEED_RECORDS_SQL),
    ("quarantine_invalid_records", fq.QUARANTINE_INVALID_RECORDS_SQL),
    ("load_metrics", fq.LOAD_METRICS_SQL),
    ("duplicate_keys_in_run", fq.DUPLICATE_KEYS_IN_RUN_SQL),
    ("revision_history", fq.REVISION_HISTORY_SQL),
    ("late_arrivals", fq.LATE_ARRIVALS_SQL),
    ("run_change_summary", fq.RUN_CHANGE_SUMMARY_SQL),
    ("landing_page_audit", fq.LANDING_PAGE_AUDIT_SQL),
    ("check_not_null", qq.CHECK_NOT_NULL_SQL),
    ("check_unique", qq.CHECK_UNIQUE_SQL),
    ("check_unique_combination", qq.CHECK_UNIQUE_COMBINATION_SQL),
    ("quality_report", qq.QUALITY_REPORT_SQL),
    ("check_freshness", qq.CHECK_FRESHNESS_SQL),
    ("check_intensity_bounds", qq.CHECK_INTENSITY_BOUNDS_SQL),
    ("check_imputation", qq.CHECK_IMPUTATION_SQL),
    ("check_accepted_fuels", qq.CHECK_ACCEPTED_FUELS_SQL),
    ("unit_mismatch_check", qq.UNIT_MISMATCH_CHECK_SQL),
    ("negative_generation_report", qq.NEGATIVE_GENERATION_REPORT_SQL),
    ("respondent_name_changes", qq.RESPONDENT_NAME_CHANGES_SQL),
    ("fuel_catalog", qq.FUEL_CATALOG_SQL),
    ("respondent_hour_slice", qq.RESPONDENT_HOUR_SLICE_SQL),
    ("fuel_hours_slice", qq.FUEL_HOURS_SLICE_SQL),
    ("slice_count", qq.SLICE_COUNT_SQL),
    ("preview_slice", qq.PREVIEW_SLICE_SQL),
    ("snapshot_raw", qq.SNAPSHOT_RAW_SQL),
    ("rolling_window", qq.ROLLING_WINDOW_SQL),
    ("coverage_gaps", qq.COVERAGE_GAPS_SQL),
    ("fuel_series_islands", qq.FUEL_SERIES_ISLANDS_SQL),
    ("trailing_24h_intensity", tq.TRAILING_24H_INTENSITY_SQL),
    ("intensity_day_over_day", tq.INTENSITY_DAY_OVER_DAY_SQL),
    ("fuel_mix_shift", tq.FUEL_MIX_SHIFT_SQL),
    ("cleanest_hours", tq.CLEANEST_HOURS_SQL),
    ("cleanest_window", tq.CLEANEST_WINDOW_SQL),
    ("respondent_daily_ranking", tq.RESPONDENT_DAILY_RANKING_SQL),
    ("invalid_reasons_by_run", fq.INVALID_REASONS_BY_RUN_SQL),
    ("imputation_exposure", qq.IMPUTATION_EXPOSURE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_medium(spark, medium, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, medium), duck(medium, sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd(spark, data_root, name, sql):
    folder = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder, sql))
