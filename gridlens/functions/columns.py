"""Reusable column expressions.

They compose only built-in Spark functions, so every operator that uses them
stays inside whole-stage code generation; there is no Python UDF anywhere in
the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one period layout the service sends: YYYY-MM-DDTHH, UTC.
PERIOD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}\z"

# An optionally signed decimal numeral, padded with white space.
NUMERAL_PATTERN = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"

WHOLE_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"

# Column length limits of the raw table: text column -> maximum characters.
TEXT_LIMITS = {
    "respondent": 50,
    "respondent_name": 255,
    "fueltype": 10,
    "type_name": 255,
    "value_units": 50,
}


def parse_period(text: Column) -> Column:
    """Hour named by ``YYYY-MM-DDTHH`` text as timestamp_ntz, else null.

    Offsets, a ``Z`` suffix, spaces, minutes, other layouts, impossible dates
    and hours outside 00-23 all give null rather than a shifted hour.
    """
    parts = [
        F.substring(text, 1, 4), F.substring(text, 6, 2),
        F.substring(text, 9, 2), F.substring(text, 12, 2),
    ]
    made = F.try_make_timestamp_ntz(
        *[p.cast("int") for p in parts], F.lit(0), F.lit(0)
    )
    return F.when(text.rlike(PERIOD_PATTERN), made)


def parse_value(text: Column) -> Column:
    """Numeral text as decimal(15,2), rounded half away from zero, else null.

    Surrounding white space is ignored. Anything that is not a plain signed
    decimal numeral (NaN, words, dashes, exponents, two points) and any value
    needing more than 13 integer digits gives null. The pattern admits only
    plain numerals; the cast then trims the same ASCII white space the
    pattern allows and rounds half away from zero.
    """
    return F.when(text.rlike(NUMERAL_PATTERN), text.try_cast("decimal(15,2)"))


def whole_number(text: Column) -> Column:
    """Text holding a whole number as bigint, else null."""
    digits = F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def rejection_reason(prefix: str = "", period: Column | None = None,
                     value: Column | None = None) -> Column:
    """Why a text record may not be loaded, or null when it may.

    The first failing rule wins: ``missing`` (a business field is null),
    ``bad_period``, ``bad_value``, then ``too_long`` (a text longer than its
    raw-table column allows, counted in Unicode characters, untrimmed).
    ``prefix`` selects the text columns, e.g. ``"r."`` inside a struct;
    ``period`` and ``value`` may pass already parsed columns so that the
    text is parsed only once.
    """
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    fields = ["period", "respondent", "respondent_name", "fueltype", "type_name", "value",
              "value_units"]
    missing = None
    for name in fields:
        term = c(name).isNull()
        missing = term if missing is None else (missing | term)
    too_long = None
    for name, limit in TEXT_LIMITS.items():
        term = F.char_length(c(name)) > limit
        too_long = term if too_long is None else (too_long | term)
    typed_period = parse_period(c("period")) if period is None else period
    typed_value = parse_value(c("value")) if value is None else value
    return (
        F.when(missing, F.lit("missing"))
        .when(typed_period.isNull(), F.lit("bad_period"))
        .when(typed_value.isNull(), F.lit("bad_value"))
        .when(too_long, F.lit("too_long"))
    )


def intensity(co2: Column, generation: Column) -> Column:
    """co2 / (generation x 1000) as double; null when generation is 0.

    Both exact decimal sums are widened to double before dividing, so the
    ratio keeps full double precision instead of decimal division's scale.
    """
    return F.when(
        generation != 0, co2.cast("double") / (generation.cast("double") * F.lit(1000.0))
    )


def share(part: Column, total: Column) -> Column:
    """part / total as double; null when the total is 0. Never clamped."""
    return F.when(total != 0, part.cast("double") / total.cast("double"))


def epoch_hours(ts: Column) -> Column:
    """Whole hours from 1970-01-01 00:00 to a timestamp_ntz, as bigint.

    Used to order and range-frame hourly series. It works on wall-clock
    values, so it does not depend on the session time zone.
    """
    return F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)
