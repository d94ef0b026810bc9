"""Landed API pages: JSON envelopes stored as text, one row per page.

Pages are parsed with a declared schema in which every record field is
text. Bare JSON numbers are quoted before parsing so that a value keeps its
text exactly as the service wrote it (``1.50`` stays ``1.50``; it is not
re-printed by a float formatter). Truncated pages are set aside, not fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.functions import whole_number

RECORD_FIELDS = {
    "period": "period",
    "respondent": "respondent",
    "respondent-name": "respondent_name",
    "fueltype": "fueltype",
    "type-name": "type_name",
    "value": "value",
    "value-units": "value_units",
}

PAGE_KEY = ["run_id", "page_no"]

# Spare copies of pages that fit into every task's memory, at about 200 bytes each.
COPIES = 100_000

# A bare JSON number of a known field. Quotes inside a JSON string are escaped,
# so no text can look like a field's name with its quotes.
_FIELD_NAMES = "|".join([*RECORD_FIELDS, "total"])
_BARE_NUMBER = (
    rf'("(?:{_FIELD_NAMES})"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}}\]])'
)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page_no); copies of a page are identical."""
    return pages.dropDuplicates(PAGE_KEY)


def read_distinct_pages(spark: SparkSession, path: str) -> DataFrame:
    """The landed pages stored at ``path``, one copy of each.

    Copies are told apart by their file and row there, from the page keys alone. Those to skip
    are few and are sent to every task, so that no page body crosses a shuffle; only beyond
    ``COPIES`` of them is the table joined by key.
    """
    pages = spark.read.parquet(path)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = pages.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LANDING_PAGES], place.alias("place"))
    landed = placed.groupBy(*PAGE_KEY).agg(F.collect_list("place").alias("places")).where(F.size("places") > 1)
    spare = landed.select(F.explode(F.slice(F.array_sort("places"), 2, F.size("places"))).alias("place"))
    few = spare.limit(COPIES + 1).count() <= COPIES
    return placed.join(F.broadcast(spare) if few else spare, "place", "left_anti").drop("place")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``parse_ok``, ``claimed_total`` and the parsed ``records`` array.

    ``json_ok`` is true when the body is one complete JSON value; ``parse_ok`` when,
    in addition, its ``response.data`` is an array; ``records`` is null otherwise.
    """
    quoted = F.regexp_replace(F.col("body"), _BARE_NUMBER, '$1"$2"')
    # The parser ignores what follows a value, which no text can hide from both brackets.
    one_value = (
        F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit("}"))).isNotNull()
    )
    parsed = F.from_json(
        quoted, schemas.API_PAGE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    )
    with_json = pages.withColumn("_j", parsed).withColumn("_ok", F.coalesce(one_value, F.lit(False)))
    json_ok = F.col("_ok")
    fits = F.col("_j").isNotNull() & F.col("_j._corrupt_record").isNull()
    ok = json_ok & fits & F.col("_j.response.data").isNotNull()
    # A body of another shape may still state a total.
    total = F.coalesce(F.col("_j.response.total"), F.get_json_object("body", "$.response.total"))
    return with_json.select(
        *[c for c in pages.columns if c != "body"],
        json_ok.alias("json_ok"),
        ok.alias("parse_ok"),
        F.when(json_ok, whole_number(total)).alias("claimed_total"),
        F.when(ok, F.col("_j.response.data")).alias("records"),
    )


def unnest_landing_pages(pages: DataFrame, distinct: bool = False) -> DataFrame:
    """One text row per record of each distinct parseable page, with its position.

    ``distinct`` says that ``pages`` holds each page once already.
    """
    parsed = parse_pages(pages if distinct else distinct_pages(pages)).where(F.col("parse_ok"))
    exploded = parsed.select("run_id", "page_no", F.posexplode("records").alias("row_no", "r"))
    return exploded.select(
        "run_id", "page_no", F.col("row_no").cast("int").alias("row_no"),
        *[F.col(f"r.`{src}`").alias(dst) for src, dst in RECORD_FIELDS.items()],
    )


def unparseable_pages(pages: DataFrame, distinct: bool = False) -> DataFrame:
    """(run_id, page_no, fetched_at) of distinct pages whose body does not parse."""
    return parse_pages(pages if distinct else distinct_pages(pages)).where(~F.col("parse_ok")).select(
        "run_id", "page_no", "fetched_at"
    )


def landing_page_audit(pages: DataFrame) -> DataFrame:
    """Per distinct page: copies landed, parse status, records and claimed total.

    Every copy is parsed where it lies and only what is known of it is grouped, so that no
    body crosses a shuffle.
    """
    known = parse_pages(pages).select(*PAGE_KEY, "parse_ok", F.size("records").alias("size"), "claimed_total")
    first = lambda name: F.first(name).alias(name)  # copies of a page are identical
    parsed = known.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), first("parse_ok"), first("size"), first("claimed_total")
    )
    return parsed.select(
        "run_id", "page_no", "copies", "parse_ok",
        F.when(F.col("parse_ok"), F.col("size")).cast("int").alias("records"),
        "claimed_total",
    )
