"""Comparison helpers: run a DuckDB statement over a data folder, compare frames."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import SparkSession

from gridlens import jobs, schemas

# Emission factors in kg CO2 per kWh by fuel name.
SHIPPED_FACTORS = [
    ("Battery storage", "0.0"),
    ("Coal", "0.92"),
    ("Natural Gas", "0.49"),
    ("Nuclear", "0.012"),
    ("Petroleum", "0.73"),
    ("Other", "0.15"),
    ("Pumped storage", "0.011"),
    ("Solar", "0.041"),
    ("Solar with integrated battery storage", "0.041"),
    ("Hydro", "0.011"),
    ("Wind", "0.011"),
]

TABLES = ["generation_raw", "fuel_factors", "feed_records", "pull_runs", "landing_pages"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    if "emissions" in sql:
        # Statements on marts start from this relation, whose values other tests work out by hand.
        relation = jobs.row_emissions(SparkSession.getActiveSession(), folder).toArrow()
        con.register("emissions", relation)
    return con.execute(sql).df()


def shipped_factors(spark):
    return spark.createDataFrame(
        [(name, Decimal(value)) for name, value in SHIPPED_FACTORS], schemas.FUEL_FACTORS
    )


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in t)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Assert equal multisets of rows (order-free), floats to ``rel``."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a = sorted(rows(got, cols), key=_key)
    b = sorted(rows(expected, cols), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
