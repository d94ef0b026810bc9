"""From recorded reads of the data service to the raw table, in one job.

Everything a load leaves behind lies under its folder: ``archive`` (the complete reads'
answers as received), ``reads`` (how each read ended), ``quarantine`` (invalid records),
``read_reports`` (what each read submitted) and the raw table itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import parse_period
from gridlens.operators import feed as fd
from gridlens.operators.upsert import merge_state
from gridlens.plans.loads import check_records
from gridlens.plans.store import DateVersionedTable
from gridlens.schemas import BUSINESS_COLUMNS
from gridlens.sources import recorded


def read_log(answers: DataFrame) -> DataFrame:
    """Per read, as a pull: its id, the time it is ordered by, and the range it asked for.

    That time is the hour named by the latest end of its slices.
    """
    return answers.groupBy(F.col("read_id").alias("run_id")).agg(
        parse_period(F.max("req_end")).alias("run_ts"),
        parse_period(F.min("req_start")).alias("window_start"), parse_period(F.max("req_end")).alias("window_end"),
    )


def as_feed(records: DataFrame) -> DataFrame:
    """Records of complete reads laid out like those of archived pulls.

    A read's slices take the place of pages, in order of their start.
    """
    slices = records.select("read_id", "slice_start").distinct()
    number = F.row_number().over(Window.partitionBy("read_id").orderBy("slice_start")) - 1
    numbered = slices.withColumn("page_no", number)
    return records.join(numbered, ["read_id", "slice_start"]).select(
        F.col("read_id").alias("run_id"), "page_no", "row_no", *BUSINESS_COLUMNS
    )


def load_service_reads(table: DateVersionedTable, responses: DataFrame, root: str) -> DataFrame:
    """Archive, check and merge every complete read; returns how each read ended.

    Reads with a failed request or a missing page are set aside whole. The others' valid
    records are merged into ``table`` in one commit by the rules of all loads, in order of
    (latest slice end, read, slice, position). Loading the same reads again changes nothing.
    """
    spark, here = responses.sparkSession, f"{root.rstrip('/')}/load={uuid.uuid4().hex}"

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{here}/{name}")
        return spark.read.schema(df.schema).parquet(f"{here}/{name}")

    answers = kept(recorded.parse_answers(responses), "answers")
    outcomes = kept(recorded.read_outcomes(answers), "reads")
    complete = outcomes.filter("complete").select("read_id")
    responses.join(complete, "read_id", "left_semi").write.partitionBy("read_id").json(f"{here}/archive")

    feed = as_feed(recorded.complete_reads(answers, outcomes))
    log = read_log(answers)
    valid, invalid = check_records(feed, f"{here}/records")
    kept(invalid.select("run_id", "page_no", "row_no", *BUSINESS_COLUMNS, "reason"), "quarantine")
    submitted = valid.select("run_id").union(invalid.select("run_id")).groupBy("run_id").agg(F.count("*").alias("row_count"))
    whole = log.join(complete, log["run_id"] == complete["read_id"], "left_semi")
    kept(
        whole.join(submitted, "run_id", "left").select(
            F.col("run_id").alias("read_id"), F.coalesce("row_count", F.lit(0)).alias("row_count"), "window_start", "window_end"
        ), "read_reports",
    )
    readings = valid.join(log.select("run_id", "run_ts"), "run_id").select(*fd.ARRIVAL_ORDER, *BUSINESS_COLUMNS)
    days = table.days_in(readings)
    if days:
        table.commit(merge_state(table.read(days), readings, table.max_id()), days, label="service reads")
    return outcomes
