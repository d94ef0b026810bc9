"""Ready-to-run jobs over a data folder.

Each job takes a SparkSession and the folder holding the tables
(``generation_raw``, ``fuel_factors``, ``feed_records``, ``pull_runs``,
``landing_pages`` as Parquet) and returns a DataFrame; nothing is collected.
Parameters keep the defaults documented on each job; the operator functions
they call take every parameter explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import analytics, approx, balance, feed, history, marts, quality, series, slices, trends, upsert
from gridlens.operators import emissions as em
from gridlens.operators.staging import stage_generation as _stage
from gridlens.plans import loads, publish, refresh, service_reads
from gridlens.session import new_run_dir, use_utc
from gridlens.sources import archive, landing, recorded, tables
from gridlens.sources import factors as fx
from gridlens.streaming import refresh as stream


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.generation_raw(use_utc(spark), folder)


def _factors(spark: SparkSession, folder: str) -> fx.FactorTable:
    return fx.load_factors(tables.fuel_factors(use_utc(spark), folder))


def _emissions(spark: SparkSession, folder: str, scale: int = 1) -> DataFrame:
    return em.with_factor_set(_stage(_raw(spark, folder)), _factors(spark, folder), scale)


# --- staging and emissions -------------------------------------------------

def stage_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings renamed and typed into the staging relation."""
    return _stage(_raw(spark, folder))


def join_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged reading with the factor of its exact fuel name, or null."""
    joined = em.join_factors(_stage(_raw(spark, folder)), _factors(spark, folder))
    return joined.select("energy_data_id", "fuel_type_name", "raw_emissions_factor")


def impute_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged reading with a usable factor and the imputation flag."""
    f = _factors(spark, folder)
    out = em.impute_factors(em.join_factors(_stage(_raw(spark, folder)), f), f)
    return out.select(
        "energy_data_id", "fuel_type_name", "emissions_factor_gco2_per_kwh",
        "is_emissions_factor_imputed",
    )


def row_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """The emissions relation: staged readings with factor, flag and CO2."""
    return _emissions(spark, folder)


def strict_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy value x factor per raw reading; fails on unknown fuel names."""
    return em.strict_emissions(_raw(spark, folder), _factors(spark, folder))


def load_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The factor table, after rejecting it if it cannot serve the emissions step."""
    return _factors(spark, folder).df


# --- marts ---------------------------------------------------------------

def hourly_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: each operator's carbon intensity in each hour."""
    return marts.hourly_intensity(_emissions(spark, folder))


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The 'daily' mart as shipped: the hourly intensity relation."""
    return marts.daily_rollup(_emissions(spark, folder))


def intensity_true_grams(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly intensity with factors converted to true grams per kWh."""
    return marts.hourly_intensity(_emissions(spark, folder, scale=1000))


def hourly_by_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Generation and CO2 per hour, operator and reported fuel."""
    return marts.hourly_by_fuel(_emissions(spark, folder))


def hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly fuel rows with their operator-hour totals."""
    e = _emissions(spark, folder).repartition("period_utc", "respondent")
    return marts.hourly_totals(marts.hourly_by_fuel(e))


def fuel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each fuel's hourly share of its operator's generation and emissions."""
    return marts.fuel_mix(_emissions(spark, folder))


def daily_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator's intensity per UTC day."""
    return marts.daily_intensity(_emissions(spark, folder))


def daily_intensity_local(spark: SparkSession, folder: str,
                          tz: str = "America/New_York") -> DataFrame:
    """Each operator's intensity per local calendar day in ``tz``."""
    return marts.daily_intensity_local(_emissions(spark, folder), tz)


def monthly_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator's intensity per UTC month."""
    return marts.monthly_intensity(_emissions(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator's pooled intensity by UTC hour of day."""
    return marts.hour_of_day_profile(_emissions(spark, folder))


def system_hourly_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Intensity of all operators together in each hour."""
    return marts.system_hourly_intensity(_emissions(spark, folder))


def fuel_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fuel mix per operator."""
    return marts.fuel_share_by_day(_emissions(spark, folder))


def fuel_share_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel mix per operator over the whole range."""
    return marts.fuel_share_overall(_emissions(spark, folder))


def fuel_generation_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Generation and CO2 per fuel name and UTC day across operators."""
    return marts.fuel_generation_by_day(_emissions(spark, folder))


def fuel_mix_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Wide hourly fuel mix with one column per fuel name of the factor table."""
    f = _factors(spark, folder)
    names = [r[0] for r in f.df.select("fuel_type_name").orderBy("fuel_type_name").collect()]
    return marts.fuel_mix_pivot(em.row_emissions(_stage(_raw(spark, folder)), f), names)


def scoped_hourly_intensity(spark: SparkSession, folder: str,
                            codes: tuple[str, ...] = ("MERID",)) -> DataFrame:
    """Hourly intensity of the listed operator codes only."""
    return marts.hourly_intensity(slices.scope_respondents(_emissions(spark, folder), list(codes)))


# --- slices and legacy reports ---------------------------------------------

# The operator and hours the legacy slice reports look at by default.
DEFAULT_SLICE_NAME = "Meridian Interchange Authority, Inc."
DEFAULT_SLICE_HOUR = 2
DEFAULT_FUEL = "Solar"
DEFAULT_FUEL_HOURS = (17, 23)
PREVIEW_ROWS = 20


def respondent_hour_slice(spark: SparkSession, folder: str, name: str = DEFAULT_SLICE_NAME,
                          hour: int = DEFAULT_SLICE_HOUR) -> DataFrame:
    """Raw readings of one operator name at one UTC hour of day, all dates."""
    return slices.respondent_hour_slice(_raw(spark, folder), name, hour)


def fuel_hours_slice(spark: SparkSession, folder: str, fuel: str = DEFAULT_FUEL,
                     lo: int = DEFAULT_FUEL_HOURS[0], hi: int = DEFAULT_FUEL_HOURS[1]) -> DataFrame:
    """Raw readings of one fuel name within an inclusive UTC hour range."""
    return slices.fuel_hours_slice(_raw(spark, folder), fuel, lo, hi)


def slice_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the default fuel-hours slice and how many lie beyond the preview, which is shown."""
    chosen = fuel_hours_slice(spark, folder)
    slices.preview(chosen, PREVIEW_ROWS).show(PREVIEW_ROWS, truncate=False)
    return slices.slice_count(chosen, PREVIEW_ROWS)


def preview_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The first rows of the default fuel-hours slice by reading key."""
    return slices.preview(fuel_hours_slice(spark, folder), PREVIEW_ROWS)


def emissions_total_at_hour(spark: SparkSession, folder: str, name: str = DEFAULT_SLICE_NAME,
                            hour: int = DEFAULT_SLICE_HOUR) -> DataFrame:
    """Legacy total of value x factor over one operator-hour slice; no default factor."""
    return slices.emissions_total_at_hour(
        slices.respondent_hour_slice(_raw(spark, folder), name, hour), _factors(spark, folder)
    )


def snapshot_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's business columns in key order."""
    return slices.snapshot(_raw(spark, folder))


def rolling_window(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                   days: int = 60) -> DataFrame:
    """Raw readings inside the load window ending at ``now`` floored to the hour.

    Without ``now``, the window ends at the newest reading's hour, which
    keeps reruns over the same table identical.
    """
    raw = _raw(spark, folder)
    if now is None:
        newest = raw.agg(F.max("period")).first()[0]
        now = newest or dt.datetime(1970, 1, 1)
    return slices.rolling_window(raw, now, days)


# --- quality checks and profiles --------------------------------------------

RAW_COLUMNS = ["id", "period", "respondent", "respondent_name", "fueltype", "type_name", "value",
               "value_units", "created_at"]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every raw column."""
    return quality.check_not_null(_raw(spark, folder), RAW_COLUMNS)


def check_unique(spark: SparkSession, folder: str, column: str = "id") -> DataFrame:
    """Repeated values of one raw column (default ``id``)."""
    return quality.check_unique(_raw(spark, folder), column)


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (period, respondent, fueltype) texts among archived records."""
    return quality.check_unique_combination(
        tables.feed_records(use_utc(spark), folder), ["period", "respondent", "fueltype"]
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty declared checks over raw, factors, staging and emissions."""
    raw = _raw(spark, folder)
    factor_df = tables.fuel_factors(spark, folder)
    staging = _stage(raw)
    return quality.quality_report(raw, factor_df, staging,
                                  em.row_emissions(staging, fx.unchecked_factors(factor_df)))


def check_freshness(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                    warn_hours: float = 12, error_hours: float = 24) -> DataFrame:
    """Age of the newest load against thresholds.

    Without ``now`` the clock is the start of the newest logged pull, so the
    check asks whether the raw table caught up with the latest pull.
    """
    raw = _raw(spark, folder)
    if now is None:
        latest = tables.pull_runs(spark, folder).agg(F.max("run_ts")).first()[0]
        now = latest or dt.datetime(1970, 1, 1)
    return quality.check_freshness(raw, now, warn_hours, error_hours)


def check_intensity_bounds(spark: SparkSession, folder: str, lo: float = 0.0,
                           hi: float = 1.5) -> DataFrame:
    """Hourly intensities outside [lo, hi]."""
    return quality.check_intensity_bounds(hourly_intensity(spark, folder), lo, hi)


def check_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel names that fell back to the default factor."""
    return quality.check_imputation(_emissions(spark, folder))


def check_accepted_fuels(spark: SparkSession, folder: str) -> DataFrame:
    """Reported fuel names that the factor table does not know."""
    return quality.check_accepted_fuels(_raw(spark, folder), _factors(spark, folder))


def unit_mismatch_check(spark: SparkSession, folder: str) -> DataFrame:
    """Series reported in units other than MW."""
    return quality.unit_mismatch_check(_raw(spark, folder))


def negative_generation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Negative readings per operator and fuel name."""
    return quality.negative_generation_report(_raw(spark, folder))


def respondent_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Operator codes seen under more than one name."""
    return quality.respondent_name_changes(_raw(spark, folder))


def fuel_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel codes and names in use, and whether the factor table knows them."""
    return quality.fuel_catalog(_raw(spark, folder), _factors(spark, folder))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing hours inside each operator-and-fuel series."""
    return series.coverage_gaps(_raw(spark, folder))


def fill_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour of each operator-and-fuel series, with missing readings estimated."""
    return series.fill_missing_readings(_raw(spark, folder))


def energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly generation of each operator less its demand and net exports."""
    raw = _raw(spark, folder)
    return balance.energy_balance(raw, tables.grid_demand(spark, folder), tables.grid_interchange(spark, folder))


def consumption_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly carbon intensity of the power each operator uses, imports included."""
    return balance.consumption_intensity(_emissions(spark, folder), tables.grid_interchange(spark, folder))


def demand_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy and CO2 used in each area, imports counted at their senders' intensity."""
    return balance.demand_footprint(consumption_intensity(spark, folder), tables.grid_demand(spark, folder))


def fuel_series_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive reported hours per operator-and-fuel series."""
    return series.fuel_series_islands(_raw(spark, folder))


# --- trends and rankings ---------------------------------------------------

def trailing_24h_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator's intensity over the trailing 24 hours, every hour."""
    return trends.trailing_24h_intensity(_emissions(spark, folder))


def intensity_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly intensity beside the same hour of the previous day."""
    return trends.intensity_day_over_day(_emissions(spark, folder))


def fuel_mix_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Day-to-day change in each fuel's share of an operator's generation."""
    return trends.fuel_mix_shift(fuel_share_by_day(spark, folder))


def cleanest_hours(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k cleanest hours per operator and UTC day."""
    return trends.cleanest_hours(hourly_intensity(spark, folder), k)


def cleanest_window(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """The cleanest run of k consecutive hours per operator and UTC day."""
    return trends.cleanest_window(_emissions(spark, folder), k)


def respondent_daily_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Operators ranked cleanest to dirtiest on each UTC day."""
    return trends.respondent_daily_ranking(daily_intensity(spark, folder))


# --- approximate summaries -------------------------------------------------

def approx_intensity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p10, p50, p90 of hourly intensity per operator."""
    return approx.approx_intensity_quantiles(hourly_intensity(spark, folder))


def approx_generation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50 and p95 of raw generation per fuel name."""
    return approx.approx_generation_quantiles(_raw(spark, folder))


def approx_distinct_keys_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reading keys per archived pull."""
    return approx.approx_distinct_keys_per_run(tables.feed_records(use_utc(spark), folder))


# --- archived pulls ---------------------------------------------------------

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.feed_records(use_utc(spark), folder)


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.pull_runs(use_utc(spark), folder)


def normalize_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archived records typed: period as a UTC hour, value as decimal(15,2)."""
    return feed.normalize_feed_records(_feed(spark, folder))


def validate_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record with its rejection reason, or null."""
    return feed.validate_feed_records(_feed(spark, folder))


def quarantine_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archived records that fail validation, set aside in a table of their own, with their reason."""
    bad = feed.quarantine_invalid_records(_feed(spark, folder), _runs(spark, folder))
    return _written(bad, new_run_dir(spark, "quarantine"))


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per archived pull: records submitted and the window requested."""
    return feed.load_metrics(_feed(spark, folder), _runs(spark, folder))


def duplicate_keys_in_run(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered more than once within one pull."""
    return feed.duplicate_keys_in_run(_feed(spark, folder))


def upsert_generation(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table with every valid archived record merged in, written as a whole.

    Invalid records, with their reason, and each pull's load metrics are written beside it.
    """
    root = new_run_dir(spark, "upsert")
    records, runs = _feed(spark, folder), _runs(spark, folder)
    _written(feed.quarantine_invalid_records(records, runs), f"{root}/quarantine")
    _written(feed.load_metrics(records, runs), f"{root}/load_metrics")
    merged = upsert.upsert_generation(_raw(spark, folder), feed.latest_readings(records, runs))
    return _written(merged, f"{root}/generation_raw")


def stamp_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and first-load times for keys new to the raw table."""
    valid = feed.valid_readings(_feed(spark, folder), _runs(spark, folder))
    return upsert.stamp_identity(_raw(spark, folder), valid)


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each reading's value was revised across pulls."""
    return history.revision_history(_feed(spark, folder), _runs(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, min_lag_hours: float = 24.0) -> DataFrame:
    """Keys first published long after their hour and new to the raw table."""
    return history.late_arrivals(
        _feed(spark, folder), _runs(spark, folder), _raw(spark, folder), min_lag_hours
    )


def run_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per pull: records, invalid records, keys inserted, updated, unchanged."""
    return history.run_change_summary(
        _raw(spark, folder), _feed(spark, folder), _runs(spark, folder)
    )


def _middle_ok_run(spark: SparkSession, folder: str) -> int:
    """An ``ok`` pull present in the archive: the middle one in arrival order."""
    okp = feed.ok_pulls(_runs(spark, folder)).join(
        _feed(spark, folder).select("run_id").distinct(), "run_id", "left_semi"
    )
    ids = [r[0] for r in okp.orderBy("run_ts", "run_id").select("run_id").collect()]
    if not ids:
        raise ValueError("the archive holds no ok pull")
    return ids[(len(ids) - 1) // 2]


def raw_as_of_run(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The raw table as it stood right after pull ``run_id`` (default: the middle pull)."""
    rid = _middle_ok_run(spark, folder) if run_id is None else run_id
    return history.raw_as_of_run(_raw(spark, folder), _feed(spark, folder), _runs(spark, folder),
                                 rid)


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a stored table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- landed pages -----------------------------------------------------------

def unnest_landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One text row per record of each distinct parseable landed page.

    Pages that don't parse are set aside in a table of their own.
    """
    pages = landing.read_distinct_pages(use_utc(spark), tables.table_path(folder, "landing_pages"))
    _written(landing.unparseable_pages(pages, distinct=True), new_run_dir(spark, "bad-pages"))
    return landing.unnest_landing_pages(pages, distinct=True)


def landing_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed page: copies, parse status, records and claimed total."""
    return landing.landing_page_audit(tables.landing_pages(use_utc(spark), folder))


def read_feed_api(spark: SparkSession, folder: str) -> DataFrame:
    """Generation records of every complete read of the data service.

    How each read ended is written to a table of its own.
    """
    root = new_run_dir(spark, "reads")
    answers = _written(recorded.parse_answers(tables.api_responses(use_utc(spark), folder)), f"{root}/answers")
    return recorded.complete_reads(answers, _written(recorded.read_outcomes(answers), f"{root}/reads"))


def load_service_reads(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after every complete read of the data service has been loaded into it."""
    root = new_run_dir(spark, "service-reads")
    table = loads.bootstrap(loads.raw_table(spark, root), _raw(spark, folder))
    service_reads.load_service_reads(table, tables.api_responses(spark, folder), root)
    return loads.current_raw(table)


# --- jobs that write (into a fresh folder under spark.checkpoint.dir) -------

def archive_pull_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every ok pull as JSON Lines, one folder per pull, and read it back."""
    out = new_run_dir(spark, "archive")
    archive.archive_pull_records(_feed(spark, folder), _runs(spark, folder), out)
    return archive.read_archive(spark, out)


def _latest_ok_run(spark: SparkSession, folder: str) -> int:
    ids = loads.archived_ok_pulls(_feed(spark, folder), _runs(spark, folder))
    if not ids:
        raise ValueError("the archive holds no ok pull")
    return ids[-1]


def ingest_pull_run(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Load one pull (default: the newest ok pull) or reject it whole.

    Returns the resulting raw table: the upserted table when the pull is
    valid, the unchanged table when any of its records is invalid.
    """
    rid = _latest_ok_run(spark, folder) if run_id is None else run_id
    root = new_run_dir(spark, "ingest")
    table = loads.bootstrap(loads.raw_table(spark, root), _raw(spark, folder))
    try:
        report = loads.ingest_pull(table, _feed(spark, folder), _runs(spark, folder), rid)
    except loads.PullRejected as rejected:
        report = rejected.report
    loads.write_reports(spark, root, [report])
    return loads.current_raw(table)


def replay_pull_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every archived ok pull in arrival order onto the raw table."""
    root = new_run_dir(spark, "replay")
    table = loads.bootstrap(loads.raw_table(spark, root), _raw(spark, folder))
    done = loads.replay_pulls(table, _feed(spark, folder), _runs(spark, folder))
    loads.write_reports(spark, root, done.applied + done.rejected)
    return loads.current_raw(table)


def idempotency_audit(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Load a pull twice (default: the newest ok pull) and compare snapshots."""
    rid = _latest_ok_run(spark, folder) if run_id is None else run_id
    result = refresh.idempotency_audit(spark, _raw(spark, folder), _feed(spark, folder),
                                       _runs(spark, folder), new_run_dir(spark, "audit"), rid)
    return spark.createDataFrame(
        [(result.rows_before, result.rows_after, result.only_before, result.only_after,
          result.passed)],
        "rows_before bigint, rows_after bigint, only_before bigint, only_after bigint, "
        "passed boolean",
    )


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish the marts; returns the published hourly mart."""
    published = publish.publish_marts(spark, _raw(spark, folder), tables.fuel_factors(spark, folder),
                                      new_run_dir(spark, "publish"))
    return published.read("hourly_intensity")


def refresh_touched_dates(spark: SparkSession, folder: str, run_id: int | None = None
                          ) -> DataFrame:
    """Load a pull (default: the newest ok pull), then rebuild its days' hourly mart."""
    rid = _latest_ok_run(spark, folder) if run_id is None else run_id
    return refresh.refresh_touched_dates(
        spark, _raw(spark, folder), _feed(spark, folder), _runs(spark, folder),
        _factors(spark, folder), new_run_dir(spark, "refresh"), rid,
    )


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all archived pulls, then check and publish; returns the hourly mart."""
    _, published = refresh.end_to_end_refresh(
        spark, _raw(spark, folder), _feed(spark, folder), _runs(spark, folder),
        tables.fuel_factors(spark, folder), new_run_dir(spark, "refresh"),
    )
    return published.read("hourly_intensity")


# --- streaming --------------------------------------------------------------

def _landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landed pages' table, a single file or a folder of part files."""
    return stream.read_landing_stream(use_utc(spark), f"{folder}/landing_pages.parque[t]")


def _run_page_stream(spark: SparkSession, folder: str) -> stream.StreamState:
    """Stream the landed pages, recording only what they hold."""
    state = stream.StreamState(spark, new_run_dir(spark, "stream"))
    stream.run_page_stream(state, _landing_stream(spark, folder))
    return state


def _run_landing_stream(spark: SparkSession, folder: str) -> tuple:
    """Stream the folder's landed pages through the refresh into a fresh state."""
    state = stream.StreamState(spark, new_run_dir(spark, "stream"))
    factors = _factors(spark, folder)
    source = _landing_stream(spark, folder)
    stream.run_stream(spark, state, source, lambda: _runs(spark, folder), factors,
                      _raw(spark, folder))
    return state, factors


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after streaming every landed page into it."""
    state, _ = _run_landing_stream(spark, folder)
    return stream.stream_raw(state)


def stream_hourly_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly mart kept current by the landed-page stream."""
    state, factors = _run_landing_stream(spark, folder)
    return stream.stream_mart(state, "hourly_intensity", factors)


def stream_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records the stream set aside, with their reason."""
    return stream.stream_invalid_records(_run_page_stream(spark, folder))


def stream_pull_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per pull, what the stream saw: pages, bad pages, records, invalid, claimed total."""
    return stream.stream_pull_monitor(_run_page_stream(spark, folder))


# --- analytics ---------------------------------------------------------------

def forecast_hourly_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day hourly intensity forecast per operator."""
    return analytics.forecast_hourly_intensity(_emissions(spark, folder))


def anomalous_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that break their series' trailing pattern."""
    return analytics.anomalous_readings(_raw(spark, folder))


def marginal_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Marginal intensity per operator from hour-to-hour changes."""
    return analytics.marginal_intensity(_emissions(spark, folder))


def stream_fuel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly fuel-mix mart kept current by the landed-page stream."""
    state, factors = _run_landing_stream(spark, folder)
    return stream.stream_mart(state, "fuel_mix", factors)


def invalid_reasons_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Archived records set aside per pull and rejection reason."""
    return feed.invalid_reasons_by_run(_feed(spark, folder), _runs(spark, folder))


def imputation_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator and day, the generation and CO2 that rest on the default factor."""
    return quality.imputation_exposure(_emissions(spark, folder))
