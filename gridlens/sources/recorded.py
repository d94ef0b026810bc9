"""Recorded answers of the data service, read back as generation records.

A read asks for a time range in slices and for each slice in pages. A failed
request fails its whole read, as it does against the service itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.sources.landing import RECORD_FIELDS, parse_pages

SERVED = 200


def parse_answers(responses: DataFrame) -> DataFrame:
    """Requests with the parsed ``records`` and ``served``: answered with a page that parses.

    Store the result where more than one step reads it, so that bodies are parsed once.
    """
    served = F.coalesce(F.col("status") == SERVED, F.lit(False)) & F.col("parse_ok")
    return parse_pages(responses).withColumn("served", served)


def _answers(df: DataFrame) -> DataFrame:
    return df if "served" in df.columns else parse_answers(df)


def read_outcomes(responses: DataFrame) -> DataFrame:
    """Per read: requests made, failed requests, records served, and whether it is complete.

    A read is complete when each slice was served from offset 0 in steps of the page
    size without a gap, and only its last page holds fewer records than asked for.
    Takes requests as recorded, or as parsed by :func:`parse_answers`.
    """
    size = F.when(F.col("served"), F.size("records")).otherwise(0)
    short = size < F.col("req_length")
    slices = _answers(responses).groupBy("read_id", "req_start").agg(
        F.count("*").alias("requests"), F.count_if(~F.col("served")).alias("failed"), F.sum(size).alias("records"),
        F.count_if(short).alias("short"), F.max_by(short, "req_offset").alias("ended"),
        F.count_if(F.col("req_offset") % F.col("req_length") != 0).alias("astray"),
        F.max(F.expr("req_offset div req_length") + 1).alias("steps"), F.count_distinct("req_offset").alias("offsets"),
    )
    whole = (
        (F.col("failed") == 0) & F.col("ended") & (F.col("short") == 1) & (F.col("astray") == 0)
        & (F.col("steps") == F.col("offsets"))
    )
    return slices.groupBy("read_id").agg(
        F.sum("requests").alias("requests"), F.sum("failed").alias("failed"), F.sum("records").alias("records"),
        F.every(whole).alias("complete"),
    )


def complete_reads(responses: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """The records of all complete reads as text, with their place in the read."""
    answers = _answers(responses)
    whole = (read_outcomes(answers) if outcomes is None else outcomes).filter("complete").select("read_id")
    records = answers.join(whole, "read_id", "left_semi").select(
        "read_id", F.col("req_start").alias("slice_start"), "req_offset", F.posexplode("records").alias("at", "r")
    )
    return records.select(
        "read_id", "slice_start", (F.col("req_offset") + F.col("at")).alias("row_no"),
        *[F.col(f"r.`{source}`").alias(name) for source, name in RECORD_FIELDS.items()],
    )
