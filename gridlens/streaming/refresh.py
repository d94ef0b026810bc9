"""Keep the raw table and the marts current while landed pages stream in.

Landed pages are read with Structured Streaming's file source and handled
per micro-batch in ``foreachBatch``:

1. pages are unnested and validated; invalid records and unparseable
   pages are set aside (append-only tables, de-duplicated on read);
2. valid records are merged into the stored raw table with the same
   order-aware merge as batch loads, rewriting only the days they touch;
3. the hourly, daily-rollup and fuel-mix marts are recomputed for exactly
   the hours those records touch; other hours of the same days keep their rows.

Readings of a pull that the run log doesn't know yet wait in a table of their
own. They are merged once, as soon as the log has the pull, new pages or not.

Because the merge keeps the record with the greatest arrival order and
every side table is keyed, the result does not depend on batch boundaries,
on a page landing twice, or on a batch being replayed after a restart. The
stream's progress lives in its checkpoint; the state needs no watermark.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.operators import feed as fd
from gridlens.operators import marts
from gridlens.operators.emissions import row_emissions
from gridlens.operators.staging import stage_generation
from gridlens.operators.upsert import merge_state
from gridlens.plans import loads
from gridlens.plans.store import DateVersionedTable
from gridlens.sources import landing
from gridlens.sources.factors import FactorTable

MART_BUILDERS = {
    "hourly_intensity": marts.hourly_intensity,
    "daily_rollup": marts.daily_rollup,
    "fuel_mix": marts.fuel_mix,
}

QUARANTINE_KEY = ["run_id", "page_no", "row_no"]


@dataclass
class StreamState:
    """Where a landed-page stream keeps its tables, under one shared folder."""

    spark: SparkSession
    root: str
    # One object per table for the whole stream, as each keeps the commit log it has read.
    tables: dict[str, DateVersionedTable] = field(default_factory=dict, repr=False)

    @property
    def raw(self) -> DateVersionedTable:
        if "raw" not in self.tables:
            self.tables["raw"] = loads.raw_table(self.spark, self.root)
        return self.tables["raw"]

    def mart(self, name: str, sample: DataFrame) -> DateVersionedTable:
        if name not in self.tables:
            self.tables[name] = DateVersionedTable(self.spark, f"{self.root}/marts/{name}",
                                                   sample.schema, "period_utc")
        return self.tables[name]

    @property
    def quarantine_dir(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def waiting_dir(self) -> str:
        """Valid readings of pulls that the run log didn't know yet, a folder for each pull."""
        return f"{self.root}/waiting"

    @property
    def settled_dir(self) -> str:
        """Pulls whose waiting readings have been merged, or dropped with a failed pull."""
        return f"{self.root}/settled"

    @property
    def page_facts_dir(self) -> str:
        return f"{self.root}/page_facts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def read_landing_stream(spark: SparkSession, source: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a stream with the declared schema.

    ``source`` is a folder of Parquet files or a pattern, such as the path of a
    table that may be a single file as well as a folder of part files.
    """
    reader = spark.readStream.schema(schemas.LANDING_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _marts_for(raw: DataFrame, factors: FactorTable) -> dict[str, DataFrame]:
    emissions = row_emissions(stage_generation(raw), factors)
    return {name: build(emissions) for name, build in MART_BUILDERS.items()}


def initialize(state: StreamState, raw: DataFrame, factors: FactorTable) -> None:
    """Store the starting raw table and build every mart once (idempotent)."""
    table = loads.bootstrap(state.raw, raw)
    for name, df in _marts_for(loads.current_raw(table), factors).items():
        mart = state.mart(name, df)
        if not mart.commits():
            mart.commit(df, mart.days_in(df), label="initial build")


def page_facts(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-page facts, invalid records and valid typed readings of parsed pages."""
    records = (
        parsed.where(F.col("parse_ok"))
        .select("run_id", "page_no", F.posexplode("records").alias("row_no", "r"))
        .select("run_id", "page_no", F.col("row_no").cast("int").alias("row_no"),
                *[F.col(f"r.`{src}`").alias(dst) for src, dst in landing.RECORD_FIELDS.items()])
    )
    checked = fd.with_reason(records)
    per_page = checked.groupBy("run_id", "page_no").agg(
        F.count_if(F.col("reason").isNotNull()).alias("invalid")
    )
    facts = parsed.select(
        "run_id", "page_no", "json_ok", "parse_ok",
        F.when(F.col("parse_ok"), F.size("records")).cast("bigint").alias("records"),
        "claimed_total",
    ).join(per_page, ["run_id", "page_no"], "left").fillna(0, ["invalid"])
    invalid = checked.where(F.col("reason").isNotNull())
    valid = (
        checked.where(F.col("reason").isNull()).drop("reason")
        .transform(fd.normalize_feed_records)
        .select(*QUARANTINE_KEY, *schemas.BUSINESS_COLUMNS)
    )
    return facts, invalid, valid


def record_pages(state: StreamState, pages: DataFrame, batch_id: int) -> DataFrame:
    """Write a batch's page facts, invalid records and valid readings to their tables.

    The pages are parsed once. Returns the batch's valid readings as written.
    """
    parsed = landing.parse_pages(landing.distinct_pages(pages)).persist()
    try:
        facts, invalid, valid = page_facts(parsed)
        folder = f"batch={uuid.uuid4().hex}"
        facts.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(
            state.page_facts_dir
        )
        invalid.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(
            state.quarantine_dir
        )
        valid.write.parquet(f"{state.root}/readings/{folder}")
    finally:
        parsed.unpersist()
    return state.spark.read.schema(valid.schema).parquet(f"{state.root}/readings/{folder}")


def merge_readings(state: StreamState, readings: DataFrame, factors: FactorTable,
                   label: str) -> None:
    """Merge readings (with arrival order) into the raw table and refresh the hours they touch."""
    table = state.raw
    readings = readings.select(*fd.ARRIVAL_ORDER, *schemas.BUSINESS_COLUMNS).persist()
    try:
        days = table.days_in(readings)
        if not days:
            return
        merged = merge_state(table.read(days), readings, table.max_id())
        table.commit(merged, days, label=label)
        hours = readings.select(F.col("period").alias("hour")).distinct()
        refresh_hours(state, hours, days, factors, label)
    finally:
        readings.unpersist()


def refresh_hours(state: StreamState, hours: DataFrame, days: list, factors: FactorTable,
                  label: str) -> None:
    """Recompute every mart for the given hours of the given days.

    The other hours' rows are carried over as they stand.
    """
    raw = loads.current_raw(state.raw, days)
    touched = raw.join(hours, raw["period"] == hours["hour"], "left_semi")
    for name, fresh in _marts_for(touched, factors).items():
        mart = state.mart(name, fresh)
        rows = mart.read(days)
        kept = rows.join(hours, rows["period_utc"] == hours["hour"], "left_anti")
        mart.commit(kept.unionByName(fresh), days, label=label)


def release_waiting(state: StreamState, runs: DataFrame, factors: FactorTable) -> list[int]:
    """Merge the waiting readings of pulls that the run log knows by now, each pull once.

    Readings of pulls logged as failed are let go. Returns the pulls settled. If a run
    stops before it notes them, the next one merges them again, which changes nothing.
    """
    try:
        waiting = state.spark.read.parquet(state.waiting_dir)
    except AnalysisException:  # nothing has waited so far
        return []
    try:
        settled = state.spark.read.schema("run_id bigint").parquet(state.settled_dir)
    except AnalysisException:
        settled = state.spark.createDataFrame([], "run_id bigint")
    known = fd.pull_log(runs).select("run_id", "outcome")
    # Folder names alone tell which pulls wait, at most a few between two entries of the log.
    pulls = waiting.select(F.col("run_id").cast("bigint")).distinct().join(
        settled, "run_id", "left_anti").join(known, "run_id").collect()
    ok = sorted(r["run_id"] for r in pulls if r["outcome"] == fd.OK)
    if ok:
        late = waiting.where(F.col("run_id").isin(ok)).withColumn("run_id", F.col("run_id").cast("bigint"))
        merge_readings(state, late.join(fd.ok_pulls(runs), "run_id"), factors, f"late pulls {ok}")
    if pulls:
        state.spark.createDataFrame([(r["run_id"],) for r in pulls], "run_id bigint").write.mode(
            "append").parquet(state.settled_dir)
    return sorted(r["run_id"] for r in pulls)


def apply_batch(state: StreamState, pages: DataFrame, batch_id: int, runs: DataFrame,
                factors: FactorTable) -> None:
    """Handle one micro-batch of landed pages (see the module description).

    A batch replayed after a restart merges its records again, which changes nothing.
    """
    log = fd.pull_log(runs).persist()  # the log may grow meanwhile; both steps must see the same
    try:
        release_waiting(state, log, factors)
        valid = record_pages(state, pages, batch_id)
        unknown = valid.join(log, "run_id", "left_anti")
        if not unknown.isEmpty():
            unknown.write.mode("append").partitionBy("run_id").parquet(state.waiting_dir)
        merge_readings(state, valid.join(fd.ok_pulls(log), "run_id"), factors, f"stream batch {batch_id}")
    finally:
        log.unpersist()


def run_page_stream(state: StreamState, source: DataFrame) -> None:
    """Only record what landed, page by page; no raw table and no marts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        record_pages(state, batch, batch_id)

    _drain(state, source, handle)


def _drain(state: StreamState, source: DataFrame, handle) -> None:
    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_stream(spark: SparkSession, state: StreamState, source: DataFrame,
               runs_reader, factors: FactorTable, raw: DataFrame) -> None:
    """Run the landed-page stream until the source is drained (availableNow).

    ``runs_reader`` returns the current run log; it is called per batch so a
    pull logged after the stream started is still ordered correctly. Pulls that
    were logged late are merged at the end, whether or not pages have landed.
    """
    initialize(state, raw, factors)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(state, batch, batch_id, runs_reader(), factors)

    _drain(state, source, handle)
    release_waiting(state, runs_reader(), factors)


def stream_raw(state: StreamState) -> DataFrame:
    """The raw table the stream keeps current."""
    return loads.current_raw(state.raw)


def stream_mart(state: StreamState, name: str, factors: FactorTable) -> DataFrame:
    """A mart the stream keeps current."""
    empty = state.spark.createDataFrame([], schemas.GENERATION_RAW)
    return state.mart(name, _marts_for(empty, factors)[name]).read()


def stream_invalid_records(state: StreamState) -> DataFrame:
    """Records set aside by the stream, once each, with their reason."""
    return state.spark.read.parquet(state.quarantine_dir).drop("batch_id").dropDuplicates(
        QUARANTINE_KEY
    ).select("run_id", "page_no", "row_no", *schemas.BUSINESS_COLUMNS, "reason")


def stream_pull_monitor(state: StreamState) -> DataFrame:
    """Per pull: pages, unparseable pages, records, invalid records, claimed total."""
    facts = state.spark.read.parquet(state.page_facts_dir).drop("batch_id").dropDuplicates(
        ["run_id", "page_no"]
    )
    return facts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("json_ok")).alias("bad_pages"),
        F.coalesce(F.sum(F.when(F.col("parse_ok"), F.col("records"))), F.lit(0))
        .cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(F.col("parse_ok"), F.col("invalid"))), F.lit(0))
        .cast("bigint").alias("invalid"),
        F.max(F.when(F.col("json_ok"), F.col("claimed_total"))).alias("claimed_total"),
    )
