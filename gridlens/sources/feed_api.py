"""Reading hourly generation records from the remote data service.

A Python data source (``spark.read.format("gridfeed")``) splits the
requested range into time slices, one input partition each, so executors
page through slices in parallel instead of one process paging through the
whole window. Each slice is paged by offset on a sort over the whole
reading key, so a page boundary can neither repeat nor skip a record. A
short or empty page ends a slice; an HTTP error fails the task, and Spark's
task retry re-reads that slice.

Records come out as text exactly as sent (JSON numbers keep their written
form), ready for :mod:`gridlens.operators.feed` validation.

Options: ``start`` and ``end`` (``YYYY-MM-DDTHH``, both included),
``slice_hours`` (default 24), ``page_size`` (default 5000), ``url``,
``api_key``, ``timeout`` (seconds, default 60) and ``fetcher``
(``module:function`` taking ``(url, params, timeout)`` and returning the
response body as text; the default performs an HTTP GET).
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Public endpoint of the hourly generation-by-fuel dataset.
DEFAULT_URL = "https://api.eia.gov/v2/electricity/rto/fuel-type-data/data/"

# Record fields as the service names them, in output order.
API_FIELDS = ["period", "respondent", "respondent-name", "fueltype", "type-name", "value",
              "value-units"]

SCHEMA = (
    "slice_start string, page_no int, row_no int, period string, respondent string, "
    "respondent_name string, fueltype string, type_name string, value string, "
    "value_units string"
)

PERIOD_FORMAT = "%Y-%m-%dT%H"


def http_fetch(url: str, params: dict, timeout: float) -> str:
    """GET ``url`` with ``params``; raises on any HTTP error."""
    query = urllib.parse.urlencode(params, doseq=True)
    with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as response:
        return response.read().decode("utf-8")


def _resolve(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _text(value) -> str | None:
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def request_params(start: str, end: str, offset: int, length: int, api_key: str | None) -> dict:
    """Query parameters for one page of one slice, sorted on the whole key."""
    params = {
        "frequency": "hourly", "data[0]": "value", "start": start, "end": end,
        "sort[0][column]": "period", "sort[0][direction]": "desc",
        "sort[1][column]": "respondent", "sort[1][direction]": "asc",
        "sort[2][column]": "fueltype", "sort[2][direction]": "asc",
        "offset": offset, "length": length,
    }
    if api_key:
        params["api_key"] = api_key
    return params


class TimeSlice(InputPartition):
    """An inclusive range of hours read by one task."""

    def __init__(self, start: str, end: str):
        self.start = start
        self.end = end


def time_slices(start: str, end: str, slice_hours: int) -> list[TimeSlice]:
    """Split ``start..end`` (inclusive hours) into slices of ``slice_hours``."""
    lo = dt.datetime.strptime(start, PERIOD_FORMAT)
    hi = dt.datetime.strptime(end, PERIOD_FORMAT)
    step = dt.timedelta(hours=slice_hours)
    out = []
    while lo <= hi:
        top = min(lo + step - dt.timedelta(hours=1), hi)
        out.append(TimeSlice(lo.strftime(PERIOD_FORMAT), top.strftime(PERIOD_FORMAT)))
        lo = top + dt.timedelta(hours=1)
    return out


class FeedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.start = options["start"]
        self.end = options["end"]
        self.slice_hours = int(options.get("slice_hours", 24))
        self.page_size = int(options.get("page_size", 5000))
        self.url = options.get("url", DEFAULT_URL)
        self.api_key = options.get("api_key")
        self.timeout = float(options.get("timeout", 60))
        self.fetcher = options.get("fetcher", f"{__name__}:http_fetch")

    def partitions(self):
        return time_slices(self.start, self.end, self.slice_hours)

    def read(self, partition: TimeSlice):
        fetch = _resolve(self.fetcher)
        offset, page_no = 0, 0
        while True:
            params = request_params(partition.start, partition.end, offset, self.page_size,
                                    self.api_key)
            body = fetch(self.url, params, self.timeout)
            envelope = json.loads(body, parse_float=str, parse_int=str)
            data = envelope["response"]["data"]
            for row_no, record in enumerate(data):
                yield (partition.start, page_no, row_no,
                       *[_text(record.get(f)) for f in API_FIELDS])
            if len(data) < self.page_size:
                return
            offset += self.page_size
            page_no += 1


class FeedApiDataSource(DataSource):
    """``spark.read.format("gridfeed")``: hourly records of a time range."""

    @classmethod
    def name(cls) -> str:
        return "gridfeed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FeedApiReader:
        return FeedApiReader(self.options)


def read_feed_api(spark, start: str, end: str, **options):
    """Read records for ``start..end`` from the service (see module options)."""
    spark.dataSource.register(FeedApiDataSource)
    reader = spark.read.format("gridfeed").option("start", start).option("end", end)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
