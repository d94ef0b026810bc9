"""Declared schemas of every relation the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Natural key of a reading: one hour, one operator, one reported fuel code.
READING_KEY = ["period", "respondent", "fueltype"]

# Business columns of the raw table, in order (no id, no created_at).
BUSINESS_COLUMNS = [
    "period", "respondent", "respondent_name", "fueltype", "type_name", "value", "value_units",
]

# Columns that a reading's latest record overwrites on an existing key.
REVISABLE_COLUMNS = ["respondent_name", "type_name", "value", "value_units"]

RAW_COLUMNS = ["id", *BUSINESS_COLUMNS, "created_at"]

VALUE_TYPE = T.DecimalType(15, 2)
FACTOR_TYPE = T.DecimalType(9, 4)
CO2_TYPE = T.DecimalType(30, 6)

GENERATION_RAW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("period", T.TimestampNTZType()),
    T.StructField("respondent", T.StringType()),
    T.StructField("respondent_name", T.StringType()),
    T.StructField("fueltype", T.StringType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("value_units", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

FUEL_FACTORS = T.StructType([
    T.StructField("fuel_type_name", T.StringType()),
    T.StructField("emissions_factor_gco2_per_kwh", FACTOR_TYPE),
])

# Archived pull records: every business field is text exactly as received.
FEED_RECORDS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS],
])

PULL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("archive_name", T.StringType()),
])

LANDING_PAGES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("read_id", T.LongType()),
    T.StructField("req_start", T.StringType()),
    T.StructField("req_end", T.StringType()),
    T.StructField("req_offset", T.IntegerType()),
    T.StructField("req_length", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

GRID_DEMAND = T.StructType([
    T.StructField("period", T.TimestampNTZType()),
    T.StructField("respondent", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("demand_mw", VALUE_TYPE),
])

GRID_INTERCHANGE = T.StructType([
    T.StructField("period", T.TimestampNTZType()),
    T.StructField("from_respondent", T.StringType()),
    T.StructField("to_respondent", T.StringType()),
    T.StructField("flow_mw", VALUE_TYPE),
])

# One API record inside a page envelope; hyphenated names as the service sends them.
API_RECORD = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("respondent", T.StringType()),
    T.StructField("respondent-name", T.StringType()),
    T.StructField("fueltype", T.StringType()),
    T.StructField("type-name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("value-units", T.StringType()),
])

API_PAGE = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("total", T.StringType()),
        T.StructField("data", T.ArrayType(API_RECORD)),
    ])),
    T.StructField("_corrupt_record", T.StringType()),
])
