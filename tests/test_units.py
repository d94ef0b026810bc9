"""Operators on small rows built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.functions import parse_period, parse_value, rejection_reason
from gridlens.operators import emissions as em
from gridlens.operators import marts, trends
from gridlens.operators.staging import stage_generation
from gridlens.sources import factors as fx
from gridlens.sources import landing
from tests.helpers import shipped_factors

# Made-up readings for the test: two invented operators on two April days.
HAND_ROWS = [
    ("2026-04-13 02:00:00", "ISNE", "New England", "F2", "Natural Gas", "600"),
    ("2026-04-13 02:00:00", "ISNE", "New England", "F3", "Nuclear", "300"),
    ("2026-04-13 02:00:00", "ISNE", "New England", "F9", "Hydro", "100"),
    ("2026-04-13 03:00:00", "ISNE", "New England", "F1", "Coal", "100"),
    ("2026-04-13 03:00:00", "ISNE", "New England", "F11", "Geothermal", "100"),
    ("2026-04-13 04:00:00", "ISNE", "New England", "F7", "Solar", "0"),
    ("2026-04-13 05:00:00", "ISNE", "New England", "F2", "Natural Gas", "150"),
    ("2026-04-13 05:00:00", "ISNE", "New England", "F6", "Pumped storage", "-50"),
    ("2026-04-13 06:00:00", "ISNE", "New England", "F0", "Battery storage", "40"),
    ("2026-04-13 17:00:00", "ISNE", "New England", "F7", "Solar", "10"),
    ("2026-04-13 02:00:00", "GRID1", "Region 1", "F10", "Wind", "50"),
    ("2026-04-13 02:00:00", "GRID1", "Region 1", "F0", "Battery storage", "-50"),
    ("2026-04-14 02:00:00", "ISNE", "New England", "F2", "Natural Gas", "200"),
]


@pytest.fixture(scope="module")
def hand(spark):
    rows = [
        (i + 1, dt.datetime.fromisoformat(p), r, n, f, t, Decimal(v), "MW",
         dt.datetime(2026, 4, 15))
        for i, (p, r, n, f, t, v) in enumerate(HAND_ROWS)
    ]
    raw = spark.createDataFrame(rows, schemas.GENERATION_RAW)
    factors = fx.load_factors(shipped_factors(spark))
    return raw, factors, em.row_emissions(stage_generation(raw), factors)


def test_hourly_intensity_hand_case(hand):
    _, _, emissions = hand
    got = {
        (r["period_utc"].strftime("%d %H"), r["respondent"]):
            (float(r["total_co2_grams"]), float(r["total_generation_mw"]),
             r["carbon_intensity_g_per_kwh"])
        for r in marts.hourly_intensity(emissions).collect()
    }
    assert len(got) == 8
    assert got[("13 02", "ISNE")][:2] == (298700.0, 1000.0)
    assert got[("13 02", "ISNE")][2] == pytest.approx(0.2987)
    assert got[("13 03", "ISNE")][2] == pytest.approx(0.535)
    assert got[("13 04", "ISNE")][2] is None
    assert got[("13 05", "ISNE")][2] == pytest.approx(0.7295)
    assert got[("13 06", "ISNE")][2] == 0.0
    assert got[("13 17", "ISNE")][2] == pytest.approx(0.041)
    assert got[("13 02", "GRID1")][:2] == (550.0, 0.0) and got[("13 02", "GRID1")][2] is None
    assert got[("14 02", "ISNE")][2] == pytest.approx(0.49)
    assert emissions.where("is_emissions_factor_imputed").count() == 1


def test_fuel_mix_daily_and_rankings_hand_case(hand):
    _, _, emissions = hand
    mix = marts.fuel_mix(emissions).where(
        (F.col("respondent") == "ISNE") & (F.hour("period_utc") == 2)
        & (F.dayofmonth("period_utc") == 13)
    ).orderBy(F.desc("generation_mw")).collect()
    assert [r["generation_share"] for r in mix] == pytest.approx([0.6, 0.3, 0.1])
    assert [r["emissions_share"] for r in mix] == pytest.approx([0.984265, 0.012052, 0.003683],
                                                                abs=1e-6)
    assert marts.fuel_mix(emissions).count() == 13
    daily = marts.daily_intensity(emissions).where(
        (F.col("respondent") == "ISNE") & (F.col("day") == dt.date(2026, 4, 13))).first()
    assert float(daily["total_co2_grams"]) == 479060.0
    assert float(daily["total_generation_mw"]) == 1350.0
    assert daily["carbon_intensity_g_per_kwh"] == pytest.approx(0.354859, abs=1e-6)
    best = trends.cleanest_hours(marts.hourly_intensity(emissions), 3).where(
        (F.col("respondent") == "ISNE") & (F.col("day") == dt.date(2026, 4, 13))
    ).orderBy("rank").collect()
    assert [r["period_utc"].hour for r in best] == [6, 17, 2]
    prof = marts.hour_of_day_profile(emissions).where(
        (F.col("respondent") == "ISNE") & (F.col("period_hour") == 2)).first()
    assert prof["carbon_intensity_g_per_kwh"] == pytest.approx(0.330583, abs=1e-6)


def test_true_grams_scale_is_exact(hand, spark):
    raw, factors, emissions = hand
    kilo = marts.hourly_intensity(emissions)
    grams = marts.hourly_intensity(em.with_factor_set(stage_generation(raw), factors, 1000))
    j = kilo.alias("k").join(grams.alias("g"), ["period_utc", "respondent", "respondent_name"])
    bad = j.where(F.col("g.total_co2_grams") != F.col("k.total_co2_grams") * 1000)
    assert bad.count() == 0


def test_factor_table_rejections(spark):
    ok = shipped_factors(spark)
    table = fx.load_factors(ok)
    assert table.default_factor == Decimal("0.1500") and table.rows == 11
    with pytest.raises(fx.FactorTableError, match="Other"):
        fx.load_factors(ok.where(F.col("fuel_type_name") != "Other"))
    with pytest.raises(fx.FactorTableError, match="repeated"):
        fx.load_factors(ok.unionByName(ok.limit(1)))
    nulls = spark.createDataFrame([("Other", None), (None, Decimal("1"))], schemas.FUEL_FACTORS)
    with pytest.raises(fx.FactorTableError, match="null"):
        fx.load_factors(nulls)


def test_text_parsing(spark):
    # Made-up period and value texts covering the faults seen in archived pulls.
    periods = ["2026-01-09T05", "2026-02-30T05", "2026-01-09T24", "2026-01-09T05:00-05:00",
               "2026-01-09T05Z", "2026-01-09 05", "01/09/2026 05", "", None]
    values = [" 12.345 ", "-1.005", "612", "1.005", "12345678901234", "9999999999999.99",
              "NaN", "n/a", "-", "—", "1.2.3", "1e5", "", None, "+7", "12."]
    p = spark.createDataFrame([(x,) for x in periods], "t string").select(
        parse_period(F.col("t")).alias("p")).collect()
    assert p[0]["p"] == dt.datetime(2026, 1, 9, 5)
    assert all(r["p"] is None for r in p[1:])
    v = [r["v"] for r in spark.createDataFrame([(x,) for x in values], "t string").select(
        parse_value(F.col("t")).alias("v")).collect()]
    assert v[:6] == [Decimal("12.35"), Decimal("-1.01"), Decimal("612.00"), Decimal("1.01"),
                     None, Decimal("9999999999999.99")]
    assert all(x is None for x in v[6:14])
    assert v[14] == Decimal("7.00") and v[15] is None


def test_rejection_reason_order_and_lengths(spark):
    base = ["2026-01-09T05", "ABC", "Name", "GS", "Natural Gas", "12", "MW"]
    cases = [
        (base, None),
        ([None, "ABC", "Name", "GS", "Natural Gas", "x", "MW"], "missing"),
        (["bad", "ABC", "Name", "GS", "Natural Gas", "x", "MW"], "bad_period"),
        (["2026-01-09T05", "ABC", "Name", "GS", "Natural Gas", "x", "MW"], "bad_value"),
        (["2026-01-09T05", "ABC", "Name", "GS0000000011", "Natural Gas", "1", "MW"], "too_long"),
        (["2026-01-09T05", "ABC", "é" * 255, "GS", "Natural Gas", "1", "MW"], None),
        (["2026-01-09T05", "ABC", "é" * 256, "GS", "Natural Gas", "1", "MW"], "too_long"),
        (["2026-01-09T05", "", "", "", "", "1", ""], None),
    ]
    df = spark.createDataFrame([tuple(c) for c, _ in cases],
                               ", ".join(f"{c} string" for c in schemas.BUSINESS_COLUMNS))
    got = [r[0] for r in df.select(rejection_reason()).collect()]
    assert got == [want for _, want in cases]


def test_landing_pages_keep_number_text_and_set_aside_bad_pages(spark):
    # Made-up pages: one well formed, one truncated, one landed twice, one without data.
    good = ('{"response":{"total":"4","data":['
            '{"period":"2026-01-09T05","respondent":"A","respondent-name":"Alpha",'
            '"fueltype":"GS","type-name":"Natural Gas","value":1.50,"value-units":"MW"},'
            '{"period":"2026-01-09T05","respondent":"A","value":"612","extra":1},'
            '{"value":null},{"value":12345678.5}]}}')
    truncated = '{"response":{"total":"3","data":[{"period":"2026'
    no_data = '{"response":{"total":7}}'
    ts = dt.datetime(2026, 1, 9, 6)
    pages = spark.createDataFrame(
        [(1, 0, ts, good), (1, 0, ts, good), (1, 1, ts, truncated), (1, 2, ts, no_data)],
        schemas.LANDING_PAGES,
    )
    rows = landing.unnest_landing_pages(pages).orderBy("row_no").collect()
    assert [r["value"] for r in rows] == ["1.50", "612", None, "12345678.5"]
    assert rows[0]["respondent_name"] == "Alpha" and rows[1]["respondent_name"] is None
    audit = {r["page_no"]: r for r in landing.landing_page_audit(pages).collect()}
    assert audit[0]["copies"] == 2 and audit[0]["parse_ok"] and audit[0]["records"] == 4
    assert audit[0]["claimed_total"] == 4
    assert not audit[1]["parse_ok"] and audit[1]["records"] is None
    assert audit[1]["claimed_total"] is None
    assert not audit[2]["parse_ok"] and audit[2]["claimed_total"] == 7
    bad = landing.unparseable_pages(pages).collect()
    assert {(r["run_id"], r["page_no"]) for r in bad} == {(1, 1), (1, 2)}
