"""How the archive changed the raw table: revisions, late data, per-pull effects.

Records of one key are ordered by arrival. Most only repeat what an earlier pull
said, so histories are told from spells of equal content, and record by record
only for keys that a pull repeats or whose earlier content returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import parse_period
from gridlens.operators.feed import (
    PAGE_STEP, PULL_STEP, latest_readings, merged_tasks, numbered_pulls, ok_pulls, placed_records, pull_log,
    repeated_keys, stored_keys, typed_records, valid_readings, with_keys,
)
from gridlens.operators.upsert import upsert_generation
from gridlens.schemas import BUSINESS_COLUMNS, READING_KEY, REVISABLE_COLUMNS
from gridlens.session import new_run_dir

MICROS_PER_HOUR = 3_600_000_000.0

# Text layout of a period as the service sends it (one text per UTC hour).
PERIOD_TEXT = "yyyy-MM-dd'T'HH"


def spells(feed: DataFrame, runs: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """What valid records said of each key, and from which pull to which; and the keys to follow.

    A spell is a key (as text) with one content of ``fields``, its records ``n`` and its
    ``first`` and ``last`` pull. Pulls deliver the same readings again and again, so there are
    far fewer spells than records. They tell a key's whole history unless some pull repeats
    the key or an earlier content returns. Those keys are given apart, to be followed record
    by record, and have no spells.
    """
    pulls = F.broadcast(numbered_pulls(runs).select("run_id", "pull_no"))
    texts = merged_tasks(feed).join(pulls, "run_id").groupBy(*BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.min("pull_no").alias("_first"), F.max("pull_no").alias("_last"),
    )
    valid = typed_records(texts).where(F.col("reason").isNull()).withColumn("value", F.col("_value"))
    found = valid.groupBy(*READING_KEY, *fields).agg(
        F.sum("_n").alias("n"), F.min("_first").alias("first"), F.max("_last").alias("last"),
    )
    path = new_run_dir(feed.sparkSession, "spells")
    found.write.parquet(path)
    found = feed.sparkSession.read.schema(found.schema).parquet(path)
    earlier = Window.partitionBy(*READING_KEY).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    returning = found.withColumn("_till", F.max("last").over(earlier)).where(F.col("first") <= F.col("_till"))
    followed = stored_keys(returning.select(*READING_KEY).union(repeated_keys(feed)))
    return with_keys(found, followed, "left_anti"), followed


def contents(feed: DataFrame, pulls: DataFrame) -> DataFrame:
    """What the valid records of numbered pulls said of each key, as a stored table.

    A row is a key with one content, the first pull that held it (``first``) and its latest
    arrival: ``last`` (the pull), ``page_no`` and ``row_no``. ``hour`` is the period as text.
    """
    texts = placed_records(feed, pulls).groupBy(*BUSINESS_COLUMNS).agg(
        F.min("pull_no").alias("_first"), F.max("_at").alias("_last"),
    )
    valid = typed_records(texts).where(F.col("reason").isNull()).withColumns({"value": F.col("_value"), "hour": F.col("period")})
    found = valid.groupBy("hour", F.col("_period").alias("period"), *READING_KEY[1:], *REVISABLE_COLUMNS).agg(
        F.min("_first").alias("first"), F.max("_last").alias("_last"),
    ).select(
        "hour", *READING_KEY, *REVISABLE_COLUMNS, "first", F.expr(f"CAST(_last DIV {PULL_STEP}BD AS INT)").alias("last"),
        F.expr(f"CAST(_last % {PULL_STEP}BD DIV {PAGE_STEP} AS INT)").alias("page_no"),
        F.expr(f"CAST(_last % {PAGE_STEP}BD AS INT)").alias("row_no"),
    )
    path = new_run_dir(feed.sparkSession, "contents")
    found.write.parquet(path)
    return feed.sparkSession.read.schema(found.schema).parquet(path)


def content_changes(found: DataFrame, feed: DataFrame, pulls: DataFrame) -> DataFrame:
    """Each content that a key took on, with the pull that brought it (``pull_no``).

    ``found`` are the :func:`contents` of these pulls. A content begins with its first pull,
    unless contents of the key overlap or return: the records of such keys are followed pull
    by pull. ``opening`` marks a key's first content.
    """
    columns = [*READING_KEY, *REVISABLE_COLUMNS, "pull_no", "opening"]
    earlier = Window.partitionBy(*READING_KEY).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    begun = found.withColumn("_till", F.max("last").over(earlier))
    followed = stored_keys(begun.where(F.col("first") <= F.col("_till")).select("hour", *READING_KEY[1:]))
    settled = begun.join(followed, ["hour", *READING_KEY[1:]], "left_anti").select(
        *READING_KEY, *REVISABLE_COLUMNS, F.col("first").alias("pull_no"), F.col("_till").isNull().alias("opening"),
    )
    records = with_keys(feed, followed.withColumnRenamed("hour", "period"))
    typed = typed_records(placed_records(records, pulls)).where(F.col("reason").isNull()).withColumns(
        {"period": F.col("_period"), "value": F.col("_value")}
    )
    content = F.struct(*REVISABLE_COLUMNS)
    won = typed.groupBy(*READING_KEY, "pull_no").agg(F.max_by(content, "_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy(*READING_KEY).orderBy("pull_no"))
    turns = won.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    return settled.select(*columns).unionByName(
        turns.select(*READING_KEY, "now.*", "pull_no", F.col("before").isNull().alias("opening"))
    )


def revision_history(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per key: pulls holding it, distinct values, first and last value, changes.

    ``changes`` counts records whose value differs from the key's previous
    record; an identical page-edge repeat adds none.
    """
    settled, followed = spells(feed, runs, ["value"])
    calm = settled.groupBy(*READING_KEY).agg(
        F.sum("n").alias("pulls"), F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("value", "first").alias("first_value"), F.max_by("value", "last").alias("last_value"),
        (F.count(F.lit(1)) - 1).alias("changes"),
    )
    return calm.withColumn("period", parse_period(F.col("period"))).unionByName(
        followed_revisions(with_keys(feed, followed), runs)
    )


def followed_revisions(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """:func:`revision_history` from the sequence of each key's records.

    Records are first summarised per (key, pull, page), a group no larger
    than a page: its first and last value, the changes inside it, and its
    distinct values. The per-key window then runs over these summaries,
    a few per pull, so even a key repeated many times within one pull never
    puts all of its records into one task.
    """
    valid = valid_readings(feed, runs)
    page = [*READING_KEY, "run_ts", "run_id", "page_no"]
    in_page = Window.partitionBy(*page).orderBy("row_no")
    summaries = valid.withColumn("_prev", F.lag("value").over(in_page)).groupBy(*page).agg(
        F.min_by("value", F.col("row_no")).alias("_first"),
        F.max_by("value", F.col("row_no")).alias("_last"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("value") != F.col("_prev")))
        .alias("_inside"),
        F.collect_set("value").alias("_values"),
    )
    across = Window.partitionBy(*READING_KEY).orderBy("run_ts", "run_id", "page_no")
    seq = summaries.withColumns({
        "_prev_last": F.lag("_last").over(across), "_prev_run": F.lag("run_id").over(across),
    })
    order = F.struct("run_ts", "run_id", "page_no")
    return seq.groupBy(*READING_KEY).agg(
        F.count_if(F.col("_prev_run").isNull() | (F.col("_prev_run") != F.col("run_id")))
        .alias("pulls"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_values")))).cast("bigint")
        .alias("distinct_values"),
        F.min_by("_first", order).alias("first_value"),
        F.max_by("_last", order).alias("last_value"),
        (F.sum("_inside") + F.count_if(
            F.col("_prev_last").isNotNull() & (F.col("_first") != F.col("_prev_last"))
        )).cast("bigint").alias("changes"),
    )


def first_seen(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per key with a valid record: run_ts of the earliest pull holding it."""
    return valid_readings(feed, runs).groupBy(*READING_KEY).agg(
        F.min("run_ts").alias("first_seen")
    )


def late_arrivals(feed: DataFrame, runs: DataFrame, raw: DataFrame,
                  min_lag_hours: float = 24.0) -> DataFrame:
    """Keys new to the raw table whose first pull came over ``min_lag_hours`` after their hour."""
    new = first_seen(feed, runs).join(raw.select(*READING_KEY), READING_KEY, "left_anti")
    lag_hours = F.timestamp_diff("MICROSECOND", F.col("period"), F.col("first_seen")) / F.lit(
        MICROS_PER_HOUR
    )
    return new.withColumn("lag_hours", lag_hours.cast("double")).where(
        F.col("lag_hours") > F.lit(float(min_lag_hours))
    )


def run_change_summary(raw: DataFrame, feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ``ok`` pull: records, invalid records, and keys inserted/updated/unchanged.

    A key changes where a spell of it begins. Each other valid record leaves its key as it
    was, so those are counted, not compared.
    """
    settled, followed = spells(feed, runs, REVISABLE_COLUMNS)
    number = F.row_number().over(Window.partitionBy(*READING_KEY).orderBy("first"))
    old = F.struct(*[F.col(c) for c in REVISABLE_COLUMNS])
    raw_side = raw.select(
        F.date_format("period", PERIOD_TEXT).alias("period"), "respondent", "fueltype", old.alias("old"),
    )
    begun = settled.withColumn("_number", number).join(raw_side, READING_KEY, "left")
    opening, known = F.col("_number") == 1, F.col("old").isNotNull()
    differs = F.lit(False)
    for c in REVISABLE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old.{c}"))
    changes = begun.groupBy(F.col("first").alias("pull_no")).agg(
        F.count_if(opening & ~known).alias("_inserted"), F.count_if(~opening | (known & differs)).alias("_updated"),
    ).join(numbered_pulls(runs), "pull_no").select("run_id", "_inserted", "_updated")
    counts = typed_records(feed).join(F.broadcast(ok_pulls(runs)), "run_id").groupBy("run_id", "run_ts").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNotNull()).alias("invalid"),
    )
    apart = followed_changes(raw, with_keys(feed, followed), runs).select(
        "run_id", (F.col("records") - F.col("invalid")).alias("_valid"),
        *[F.col(c).alias(f"_f_{c}") for c in ("inserted", "updated", "unchanged")],
    )
    joined = counts.join(changes, "run_id", "left").join(apart, "run_id", "left").fillna(0)
    same = F.col("records") - F.col("invalid") - F.col("_valid") - F.col("_inserted") - F.col("_updated")
    return joined.select(
        "run_id", "run_ts", "records", "invalid", (F.col("_inserted") + F.col("_f_inserted")).alias("inserted"),
        (F.col("_updated") + F.col("_f_updated")).alias("updated"), (same + F.col("_f_unchanged")).alias("unchanged"),
    )


def followed_changes(raw: DataFrame, feed: DataFrame, runs: DataFrame) -> DataFrame:
    """:func:`run_change_summary` from the sequence of each key's records.

    Each key's winning record in a pull is compared with the table as it
    stood before that pull: the key's winner in its latest earlier pull, or
    the raw row when no earlier pull held it.

    One pipeline, one scan of the archive: an aggregate per (pull, key text)
    counts records and invalid ones and picks the pull's winning valid record
    (combined map-side, so a key repeated many times in one pull collapses
    early); one window per key text finds the previous winner; the raw table
    joins on the same key text, so the window's partitioning is reused; and a
    final aggregate tallies each pull.
    """
    key_text = ["period", "respondent", "fueltype"]
    typed = typed_records(feed).join(ok_pulls(runs), "run_id", "inner")
    valid = F.col("reason").isNull()
    fields = F.struct(*[
        F.col("_value").alias("value") if c == "value" else F.col(c).alias(c)
        for c in REVISABLE_COLUMNS
    ])
    per_key = typed.groupBy("run_ts", "run_id", *key_text).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~valid).alias("_bad"),
        F.max_by(F.when(valid, fields), F.when(valid, F.struct("page_no", "row_no")))
        .alias("cur"),
    )
    w = (
        Window.partitionBy(*key_text).orderBy("run_ts", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seq = per_key.withColumn("prev", F.last("cur", ignorenulls=True).over(w))
    raw_side = raw.select(
        F.date_format("period", PERIOD_TEXT).alias("period"), "respondent", "fueltype",
        F.struct(*[F.col(c) for c in REVISABLE_COLUMNS]).alias("old"),
    )
    compared = seq.join(raw_side, key_text, "left").withColumn(
        "before", F.coalesce(F.col("prev"), F.col("old"))
    )
    same = F.lit(True)
    for c in REVISABLE_COLUMNS:
        same = same & F.col(f"cur.{c}").eqNullSafe(F.col(f"before.{c}"))
    has_cur = F.col("cur").isNotNull()
    return compared.groupBy("run_id", "run_ts").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.sum("_bad").cast("bigint").alias("invalid"),
        F.count_if(has_cur & F.col("before").isNull()).alias("inserted"),
        F.count_if(has_cur & F.col("before").isNotNull() & ~same).alias("updated"),
        F.count_if(has_cur & F.col("before").isNotNull() & same).alias("unchanged"),
    )


def runs_up_to(runs: DataFrame, run_id: int) -> DataFrame:
    """The run log restricted to pulls at or before ``run_id`` in arrival order.

    Raises when ``run_id`` is not logged. Only that pull's run_ts (one value)
    reaches the driver.
    """
    log = pull_log(runs)
    row = log.where(F.col("run_id") == F.lit(run_id)).select("run_ts").first()
    if row is None:
        raise ValueError(f"pull {run_id} is not in the run log")
    if row[0] is None:
        raise ValueError(f"pull {run_id} has no run_ts")
    ts = F.lit(row[0].isoformat(sep=" ")).cast("timestamp_ntz")
    at_or_before = (F.col("run_ts") < ts) | (
        (F.col("run_ts") == ts) & (F.col("run_id") <= F.lit(run_id))
    )
    return log.where(at_or_before)


def raw_as_of_run(raw: DataFrame, feed: DataFrame, runs: DataFrame, run_id: int) -> DataFrame:
    """The raw table right after pull ``run_id`` was loaded; later pulls ignored."""
    return upsert_generation(raw, latest_readings(feed, runs_up_to(runs, run_id)))
