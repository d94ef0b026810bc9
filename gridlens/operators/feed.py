"""Archived pull records: typing, validation, quarantine and load metrics.

A pull is one read of the 60-day window from the data service; its records
arrive as text. These operators decide which records may be loaded and turn
them into typed readings that carry their arrival order:
``(run_ts, run_id, page_no, row_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import parse_period, parse_value, rejection_reason
from gridlens.schemas import BUSINESS_COLUMNS, READING_KEY
from gridlens.session import new_run_dir

ARRIVAL_ORDER = ["run_ts", "run_id", "page_no", "row_no"]

OK = "ok"

# Page and row numbers are whole numbers from 0 that take 31 bits each.
PAGE_STEP = 1 << 31
PULL_STEP = 1 << 62

# Words of 64 bits, one bit a pull, that mark which pulls hold a key.
PULL_WORDS = 8


def pull_log(runs: DataFrame) -> DataFrame:
    """The run log with logged-twice rows collapsed to one row per run_id."""
    return runs.dropDuplicates(["run_id"])


def ok_pulls(runs: DataFrame) -> DataFrame:
    """(run_id, run_ts) of each pull whose outcome is ``ok``, once per run."""
    return pull_log(runs).where(F.col("outcome") == F.lit(OK)).select("run_id", "run_ts")


def typed_records(feed: DataFrame) -> DataFrame:
    """Text records plus ``_period``, ``_value`` (parsed once) and ``reason``.

    ``reason`` is null when the record may be loaded, else the first failed
    rule; the parsed columns feed both the reason and the typed readings.

    The two parsers run inside a generator (``inline`` of a one-element
    array). A filter on ``reason`` therefore cannot be pushed below them with
    the parsers inlined into it, so each text is parsed once, not twice
    (about a third less CPU on the archive scan).
    """
    once = F.struct(
        parse_period(F.col("period")).alias("_period"), parse_value(F.col("value")).alias("_value")
    )
    parsed = feed.select("*", F.inline(F.array(once)))
    return parsed.withColumn(
        "reason", rejection_reason(period=F.col("_period"), value=F.col("_value"))
    )


def normalize_feed_records(feed: DataFrame) -> DataFrame:
    """Type the text records: ``period`` as a UTC hour, ``value`` as decimal(15,2).

    Text fields pass through untouched. Unparseable periods and values become
    null; :func:`with_reason` says why.
    """
    return feed.select(
        "run_id", "page_no", "row_no",
        parse_period(F.col("period")).alias("period"),
        "respondent", "respondent_name", "fueltype", "type_name",
        parse_value(F.col("value")).alias("value"),
        "value_units",
    )


def with_reason(feed: DataFrame) -> DataFrame:
    """The text records plus ``reason``: null when loadable, else the first failed rule."""
    return typed_records(feed).drop("_period", "_value")


def validate_feed_records(feed: DataFrame) -> DataFrame:
    """(run_id, page_no, row_no, reason) for every record, repeats included."""
    return with_reason(feed).select("run_id", "page_no", "row_no", "reason")


def quarantine_invalid_records(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Records that fail validation, as received, with their pull's run_ts and reason."""
    bad = with_reason(feed).where(F.col("reason").isNotNull())
    log = pull_log(runs).select("run_id", "run_ts")
    return bad.join(log, "run_id", "left").select(
        "run_id", "run_ts", "page_no", "row_no", *BUSINESS_COLUMNS, "reason"
    )


def typed_valid(typed: DataFrame) -> DataFrame:
    """Loadable records of :func:`typed_records` as typed readings (no run_ts yet)."""
    return typed.where(F.col("reason").isNull()).select(
        "run_id", "page_no", "row_no",
        F.col("_period").alias("period"), "respondent", "respondent_name", "fueltype",
        "type_name", F.col("_value").alias("value"), "value_units",
    )


def valid_readings(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Typed loadable records of ``ok`` pulls with their arrival order.

    Columns: run_ts, run_id, page_no, row_no and the seven business columns.
    Invalid records and records of failed or unlogged pulls are left out.
    The run log is tiny, so the join to it is a broadcast hash join.
    """
    return typed_valid(typed_records(feed)).join(ok_pulls(runs), "run_id", "inner").select(
        *ARRIVAL_ORDER, *BUSINESS_COLUMNS
    )


def numbered_pulls(runs: DataFrame) -> DataFrame:
    """(run_id, run_ts, pull_no) of each ``ok`` pull, numbered from 1 in arrival order (one row a pull)."""
    return ok_pulls(runs).withColumn("pull_no", F.row_number().over(Window.orderBy("run_ts", "run_id")))


def merged_tasks(feed: DataFrame) -> DataFrame:
    """The archive in as many tasks as run at once.

    Pulls overlap, so the more of them a task reads, the more of their records it combines
    before the shuffle.
    """
    return feed.coalesce(max(1, feed.sparkSession.sparkContext.defaultParallelism))


def placed_records(feed: DataFrame, pulls: DataFrame) -> DataFrame:
    """The records of numbered pulls, each with its arrival as one number ``_at``.

    That number is the pull's, then the page and the row within it.
    """
    starts = pulls.withColumn("_start", F.expr(f"CAST(pull_no AS DECIMAL(18,0)) * {PULL_STEP}BD"))
    page, row = (F.coalesce(F.col(c), F.lit(0)) for c in ("page_no", "row_no"))
    place = (page.cast("bigint") * F.lit(PAGE_STEP) + row).cast("decimal(19,0)")
    return merged_tasks(feed).join(F.broadcast(starts), "run_id").withColumn("_at", F.col("_start") + place)


def latest_readings(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """:func:`valid_readings` without records that a later one repeats word for word.

    Has ``first_seen`` besides: the run_ts of the earliest pull holding the same record.
    A pull covers 60 days and the next one follows within hours, so most records come
    many times. They are combined as texts, by aggregates of fixed width that need no
    sort, and only what is left is parsed and shuffled by key.
    """
    pulls = numbered_pulls(runs)
    distinct = placed_records(feed, pulls).groupBy(*BUSINESS_COLUMNS).agg(
        F.max("_at").alias("_last"), F.min("run_ts").alias("first_seen"),
    )
    typed = typed_records(distinct).where(F.col("reason").isNull()).select(
        F.expr(f"CAST(_last DIV {PULL_STEP}BD AS INT)").alias("pull_no"),
        F.expr(f"CAST(_last % {PULL_STEP}BD AS BIGINT)").alias("_place"),
        F.col("_period").alias("period"), "respondent", "respondent_name", "fueltype",
        "type_name", F.col("_value").alias("value"), "value_units", "first_seen",
    )
    return typed.join(F.broadcast(pulls), "pull_no").select(
        "run_ts", "run_id", F.expr(f"CAST(_place DIV {PAGE_STEP} AS INT)").alias("page_no"),
        (F.col("_place") % PAGE_STEP).cast("int").alias("row_no"), *BUSINESS_COLUMNS, "first_seen",
    )


def load_metrics(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per pull in the archive: records submitted and the window it requested.

    ``row_count`` counts every record submitted, repeats and invalid ones
    included; it is not the number of rows changed.
    """
    counts = feed.groupBy("run_id").agg(F.count(F.lit(1)).alias("row_count"))
    log = pull_log(runs).select("run_id", "window_start", "window_end")
    return counts.join(log, "run_id", "left").select(
        "run_id", "row_count", "window_start", "window_end"
    )


def repeated_keys(feed: DataFrame) -> DataFrame:
    """Distinct key texts that some pull delivers more than once, as a stored table.

    Per key, each pull sets its own bit: records beyond the number of set bits are repeats.
    So no row per pull and key is shuffled, whatever the order or number of pulls.
    """
    place = F.pmod("run_id", F.lit(64 * PULL_WORDS))
    bit = F.expr("shiftleft(1L, CAST(pmod(run_id, 64) AS INT))")
    words = [
        F.bit_or(F.when(F.floor(place / 64) == i, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"_w{i}")
        for i in range(PULL_WORDS)
    ]
    span = (F.col("run_id") - place).alias("_span")
    seen = merged_tasks(feed).groupBy(*READING_KEY, span).agg(F.count(F.lit(1)).alias("_n"), *words)
    pulls = sum((F.bit_count(f"_w{i}") for i in range(1, PULL_WORDS)), F.bit_count("_w0"))
    return stored_keys(seen.where(F.col("_n") > pulls).select(*READING_KEY))


def stored_keys(keys: DataFrame) -> DataFrame:
    """Distinct keys written as a table, so that a join knows its size and needn't shuffle the archive."""
    path = new_run_dir(keys.sparkSession, "keys")
    keys.distinct().write.parquet(path)
    return keys.sparkSession.read.schema(keys.schema).parquet(path)


def with_keys(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key is among ``keys`` (or is not: ``left_anti``); null equals null."""
    same = F.lit(True)
    for c in READING_KEY:
        same = same & rows[c].eqNullSafe(keys[c])
    return rows.join(keys, same, how)


def duplicate_keys_in_run(feed: DataFrame) -> DataFrame:
    """Keys delivered two or more times within one pull, as text, nulls grouping.

    ``identical`` is true when every copy agrees on all seven texts. It is
    decided from per-column min, max and null counts, which combine
    map-side, so a key repeated a million times costs no more than twice.
    Only records of keys that some pull repeats are grouped by pull.
    """
    others = [c for c in BUSINESS_COLUMNS if c not in READING_KEY]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in others:
        aggs += [
            F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"_nulls_{c}"),
        ]
    grouped = with_keys(feed, repeated_keys(feed)).groupBy("run_id", *READING_KEY).agg(*aggs).where(F.col("copies") >= 2)
    same = F.lit(True)
    for c in others:
        all_null = F.col(f"_nulls_{c}") == F.col("copies")
        none_null_equal = (F.col(f"_nulls_{c}") == 0) & (F.col(f"_min_{c}") == F.col(f"_max_{c}"))
        same = same & (all_null | none_null_equal)
    return grouped.select("run_id", *READING_KEY, "copies", same.alias("identical"))


def invalid_reasons_by_run(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per pull and rejection reason: records set aside, with the pull's run_ts."""
    bad = with_reason(feed).where(F.col("reason").isNotNull())
    counts = bad.groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("records"))
    log = pull_log(runs).select("run_id", "run_ts")
    return counts.join(log, "run_id", "left").select("run_id", "run_ts", "reason", "records")
