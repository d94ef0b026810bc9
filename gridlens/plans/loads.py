"""Loading archived pulls into the stored raw table: one pull, or a replay.

The raw table lives in a :class:`DateVersionedTable`; a pull rewrites only
the days it touches, as one commit. The commit log records which pull each
commit applied, so a replay that stops resumes after its last commit.

A replay works out what every pull changed in one pass over the archive. Each
pull still has a commit of its own, which stores only the changed rows, and
the days are rewritten once, at the end.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schemas
from gridlens.operators import feed as fd
from gridlens.operators.history import content_changes, contents
from gridlens.operators.upsert import as_state, identities, merge_state
from gridlens.plans.store import DateVersionedTable
from gridlens.schemas import BUSINESS_COLUMNS, RAW_COLUMNS, READING_KEY, REVISABLE_COLUMNS
from gridlens.session import new_run_dir, unsorted_folders

RAW_STATE_SCHEMA = T.StructType(schemas.GENERATION_RAW.fields + [
    T.StructField("_order", T.StructType([
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
    ])),
    T.StructField("_born", T.TimestampNTZType()),
])


class PullRejected(RuntimeError):
    """A pull holds invalid records and was not loaded."""

    def __init__(self, run_id: int, invalid: int, report: LoadReport | None = None):
        super().__init__(f"pull {run_id} rejected: {invalid} invalid record(s); nothing written")
        self.run_id = run_id
        self.invalid = invalid
        self.report = report


@dataclass
class LoadReport:
    """What one load did: the pull's metrics and its outcome."""

    run_id: int
    row_count: int
    invalid: int
    window_start: object
    window_end: object
    committed: bool
    version: int | None = None


def write_reports(spark: SparkSession, root: str, reports: list[LoadReport]) -> None:
    """Add each load's metrics and outcome to the table ``load_reports`` under ``root``."""
    columns = ["run_id", "row_count", "invalid", "window_start", "window_end", "committed"]
    kinds = ["bigint", "bigint", "bigint", "timestamp_ntz", "timestamp_ntz", "boolean"]
    spark.createDataFrame(
        [tuple(getattr(r, c) for c in columns) for r in reports],
        ", ".join(f"{c} {k}" for c, k in zip(columns, kinds, strict=True)),
    ).write.mode("append").parquet(f"{root.rstrip('/')}/load_reports")


@dataclass
class ReplayReport:
    applied: list[LoadReport] = field(default_factory=list)
    rejected: list[LoadReport] = field(default_factory=list)
    skipped_as_applied: list[int] = field(default_factory=list)


def raw_table(spark: SparkSession, root: str) -> DateVersionedTable:
    """The stored raw table under ``root`` (state columns included).

    Use one object per writer: it caches the commit log it extends.
    """
    return DateVersionedTable(spark, f"{root.rstrip('/')}/generation_raw", RAW_STATE_SCHEMA,
                              "period")


def bootstrap(table: DateVersionedTable, raw: DataFrame) -> DateVersionedTable:
    """Store ``raw`` as the table's first version unless it already has one."""
    if not table.commits():
        state = as_state(raw)
        table.commit(state, table.days_in(state), label="bootstrap")
    return table


def current_raw(table: DateVersionedTable, dates=None) -> DataFrame:
    """The committed raw table (business view: no state columns)."""
    return table.read(dates).select(*RAW_COLUMNS)


def _pull_info(runs: DataFrame, run_id: int):
    row = fd.pull_log(runs).where(F.col("run_id") == F.lit(run_id)).first()
    if row is None:
        raise ValueError(f"pull {run_id} is not in the run log")
    if row["outcome"] != fd.OK:
        raise ValueError(f"pull {run_id} has outcome {row['outcome']!r}, not 'ok'")
    return row


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason").isNotNull()).alias("invalid")]


def check_pulls(feed: DataFrame) -> dict[int, Row]:
    """Per pull: its records, and how many of them are invalid (one small row each)."""
    return {r["run_id"]: r for r in fd.typed_records(feed).groupBy("run_id").agg(*_counts()).collect()}


def ingest_pull(table: DateVersionedTable, feed: DataFrame, runs: DataFrame, run_id: int,
                on_invalid: str = "fail", quarantine_dir: str | None = None) -> LoadReport:
    """Validate one pull as a whole, then upsert it into the table in one commit.

    With ``on_invalid="fail"`` any invalid record rejects the pull and
    nothing is written (raises :class:`PullRejected`). With ``"quarantine"``
    invalid records are set aside (written to ``quarantine`` when given)
    and the valid ones are loaded; each such write lands in its own folder
    under ``quarantine_dir/run_id=<id>/`` (readers drop repeated records). The last record of a key in the pull
    wins; a new key gets the pull's run_ts as created_at.

    One aggregate over the pull yields its row count, its invalid count and
    the days its valid records touch (at most the days of its window), so
    the load knows what to validate and what to rewrite before any write.
    """
    info = _pull_info(runs, run_id)
    pull = feed.where(F.col("run_id") == F.lit(run_id))
    typed = fd.typed_records(pull)
    days = F.collect_set(F.when(F.col("reason").isNull(), F.to_date("_period"))).alias("days")
    stats = typed.agg(*_counts(), days).first()
    report = LoadReport(run_id, int(stats["rows"]), int(stats["invalid"]),
                        info["window_start"], info["window_end"], committed=False)
    if report.invalid and on_invalid == "fail":
        raise PullRejected(run_id, report.invalid, report)
    run_ts = F.lit(info["run_ts"].isoformat(sep=" ")).cast("timestamp_ntz")
    if report.invalid and quarantine_dir is not None:
        bad = fd.with_reason(pull).where(F.col("reason").isNotNull()).drop("run_id")
        bad.withColumn("run_ts", run_ts).write.parquet(
            f"{quarantine_dir.rstrip('/')}/run_id={run_id}/write={uuid.uuid4().hex}"
        )
    readings = (
        fd.typed_valid(typed).withColumn("run_ts", run_ts)
        .select(*fd.ARRIVAL_ORDER, *BUSINESS_COLUMNS)
    )
    days = sorted(stats["days"])
    if days:
        merged = merge_state(table.read(days), readings, table.max_id())
        report.version = table.commit(merged, days, label=f"pull {run_id}", run_id=run_id)
    report.committed = True
    return report


def check_records(feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed valid readings, and invalid records as received with their reason.

    The records are parsed and checked in one pass, which writes both kinds under ``path``.
    """
    typed = fd.typed_records(feed).withColumn("valid", F.col("reason").isNull())
    # Valid records need their texts no longer.
    text = lambda name: F.when(~F.col("valid"), F.col(name)).alias(name)
    rest = [c for c in typed.columns if c not in ("period", "value")]
    typed.select(text("period"), text("value"), *rest).write.partitionBy("valid").parquet(path)
    records = feed.sparkSession.read.schema(typed.schema).parquet(path)
    invalid = records.where(~F.col("valid")).select(*feed.columns, "reason")
    return fd.typed_valid(records.where(F.col("valid"))), invalid


def by_pull(feed: DataFrame) -> DataFrame:
    """The archive laid out with a folder for each pull, so that loading one reads only its own files."""
    path = new_run_dir(feed.sparkSession, "feed-by-pull")
    with unsorted_folders(feed.sparkSession):
        feed.write.partitionBy("run_id").parquet(path)
    return feed.sparkSession.read.schema(feed.schema).parquet(path).select(*feed.columns)


def archived_ok_pulls(feed: DataFrame, runs: DataFrame) -> list[int]:
    """Run ids of ``ok`` pulls present in the archive, in arrival order (a small list)."""
    present = feed.select("run_id").distinct()
    okp = fd.ok_pulls(runs).join(present, "run_id", "left_semi")
    return [r["run_id"] for r in okp.orderBy("run_ts", "run_id").collect()]


def ingest_pulls(table: DateVersionedTable, feed: DataFrame, runs: DataFrame,
                 run_ids: list[int]) -> LoadReport:
    """Upsert several valid pulls in one commit (the merge is order-aware, so the
    result equals applying them one by one in arrival order)."""
    group = feed.join(fd.ok_pulls(runs).where(F.col("run_id").isin(run_ids)), "run_id", "inner")
    typed = fd.typed_records(group)
    stats = typed.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason").isNotNull()).alias("invalid"),
        F.collect_set(F.when(F.col("reason").isNull(), F.to_date("_period"))).alias("days"),
    ).first()
    if stats["invalid"]:
        raise PullRejected(run_ids[0], int(stats["invalid"]))
    readings = fd.typed_valid(typed).join(
        fd.ok_pulls(runs).where(F.col("run_id").isin(run_ids)), "run_id", "inner"
    ).select(*fd.ARRIVAL_ORDER, *BUSINESS_COLUMNS)
    report = LoadReport(run_ids[-1], int(stats["rows"]), 0, None, None, committed=False)
    days = sorted(stats["days"])
    if days:
        merged = merge_state(table.read(days), readings, table.max_id())
        report.version = table.commit(merged, days, label=f"pulls {run_ids}", run_ids=run_ids)
    report.committed = True
    return report


def apply_in_turn(table: DateVersionedTable, feed: DataFrame, pulls: list[Row]) -> int:
    """Commit each of these valid pulls, given in arrival order; returns the first one's version.

    No pull may be older than what the table holds. The result is that of :func:`ingest_pull`
    for one after the other, ids included. Pulls overlap, so the archive is first reduced to
    the distinct contents of each key. They tell which pull changed which rows, and what the
    table holds in the end.
    """
    spark = feed.sparkSession
    numbered = spark.createDataFrame(
        [(p["run_id"], p["run_ts"], n) for n, p in enumerate(pulls, 1)], "run_id long, run_ts timestamp_ntz, pull_no int"
    )
    found = contents(feed, numbered)
    days = sorted(r[0] for r in found.select(F.to_date("period")).distinct().collect())
    state = table.read(days)
    state = state.unionByName(identities(found, numbered, state, table.max_id()))

    old = state.select("id", *READING_KEY, "created_at", "_born", F.struct(*REVISABLE_COLUMNS).alias("old"))
    changes = content_changes(found, feed, numbered).join(old, READING_KEY).where(
        ~(F.col("opening") & F.struct(*REVISABLE_COLUMNS).eqNullSafe(F.col("old")))
    )
    last, first = (F.broadcast(numbered.select(F.col("pull_no").alias(c), *kept)) for c, kept in (
        ("last", ["run_ts", "run_id"]), ("first", [F.col("run_ts").alias("first_seen")])))
    readings = found.join(last, "last").join(first, "first").select(*fd.ARRIVAL_ORDER, *BUSINESS_COLUMNS, "first_seen")
    order = F.lit(None).cast(RAW_STATE_SCHEMA["_order"].dataType)
    return table.commit_in_turn(
        changes.withColumn("_order", order).withColumnRenamed("pull_no", "step"),
        [(f"pull {p['run_id']}", p["run_id"]) for p in pulls],
        merge_state(state, readings, table.max_id()), days, label=f"days after pull {pulls[-1]['run_id']}",
    )


def replay_pulls(table: DateVersionedTable, feed: DataFrame, runs: DataFrame,
                 stop_after: int | None = None, pulls_per_commit: int = 1) -> ReplayReport:
    """Apply every archived ``ok`` pull in arrival order, one commit per pull.

    A pull with any invalid record is rejected whole and changes nothing.
    Pulls already recorded in the commit log are skipped, so a replay that
    stopped (``stop_after`` pulls simulates that) resumes where it left off.
    All pulls are checked by one aggregate over the archive, and applied by
    :func:`apply_in_turn`; only pulls older than the table's newest reading
    are loaded one at a time.
    ``pulls_per_commit`` above 1 groups consecutive valid pulls into one
    commit with the same result.
    """
    report = ReplayReport()
    applied = table.applied_runs()
    checked = check_pulls(feed)
    log = {r["run_id"]: r for r in fd.pull_log(runs).collect()}  # one row a pull
    pending: list[int] = []
    for run_id in archived_ok_pulls(feed, runs):
        if stop_after is not None and len(pending) >= stop_after:
            break
        if run_id in applied:
            report.skipped_as_applied.append(run_id)
            continue
        done = LoadReport(run_id, checked[run_id]["rows"], checked[run_id]["invalid"],
                          log[run_id]["window_start"], log[run_id]["window_end"], False)
        if done.invalid:
            report.rejected.append(done)
        else:
            pending.append(run_id)
            report.applied.append(done)
    if pulls_per_commit > 1:
        groups = [pending[i:i + pulls_per_commit] for i in range(0, len(pending), pulls_per_commit)]
        report.applied = [
            ingest_pulls(table, feed, runs, g) if len(g) > 1 else ingest_pull(table, feed, runs, g[0]) for g in groups
        ]
        return report
    newest = table.read().agg(F.max("_order")).first()[0] if pending else None
    late = [i for i in pending if newest and (log[i]["run_ts"], i) <= (newest["run_ts"], newest["run_id"])]
    source = by_pull(feed) if len(late) > 1 else feed
    report.applied[:len(late)] = [ingest_pull(table, source, runs, i) for i in late]
    if in_turn := report.applied[len(late):]:
        first = apply_in_turn(table, feed, [log[r.run_id] for r in in_turn])
        for version, done in enumerate(in_turn, first):
            done.version, done.committed = version, True
    return report
