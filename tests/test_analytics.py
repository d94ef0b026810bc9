"""Approximate and analytic queries against brute-force pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gridlens import jobs
from gridlens.operators import analytics
from gridlens.sources import tables


def _operator_hours(spark, folder) -> pd.DataFrame:
    e = jobs.row_emissions(spark, folder).toPandas()
    e["co2"] = e["co2_grams"].astype(float)
    e["gen"] = e["generation_mw"].astype(float)
    return e.groupby(["respondent", "period_utc"], as_index=False)[["co2", "gen"]].sum()


def _rank_ok(values: np.ndarray, v: float, q: float, tol: float = 0.01) -> bool:
    n = len(values)
    return (values <= v).sum() >= (q - tol) * n and (values < v).sum() <= (q + tol) * n


def test_intensity_quantiles_within_rank_error(spark, medium):
    got = jobs.approx_intensity_quantiles(spark, medium).toPandas()
    h = jobs.hourly_intensity(spark, medium).toPandas().dropna(
        subset=["carbon_intensity_g_per_kwh"])
    for _, row in got.iterrows():
        vals = h.loc[h.respondent == row.respondent, "carbon_intensity_g_per_kwh"].to_numpy()
        assert row.n == len(vals)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(vals, row[col], q) and row[col] in set(vals)


def test_generation_quantiles_within_rank_error(spark, medium):
    got = jobs.approx_generation_quantiles(spark, medium).toPandas()
    raw = tables.generation_raw(spark, medium).toPandas()
    raw["v"] = raw["value"].astype(float)
    for _, row in got.iterrows():
        vals = raw.loc[raw.type_name == row.type_name, "v"].to_numpy()
        assert row.n == len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(vals, float(row[col]), q)


def test_distinct_keys_within_five_percent(spark, medium):
    got = jobs.approx_distinct_keys_per_run(spark, medium).toPandas().set_index("run_id")
    feed = tables.feed_records(spark, medium).toPandas()
    exact = feed.fillna("\0null").groupby("run_id")[["period", "respondent", "fueltype"]].apply(
        lambda d: len(d.drop_duplicates()))
    for run_id, n in exact.items():
        assert abs(got.loc[run_id, "approx_keys"] - n) <= 0.05 * n
        assert got.loc[run_id, "rows"] == (feed.run_id == run_id).sum()


def test_forecast_matches_brute_force(spark, small):
    oh = _operator_hours(spark, small)
    oh["day"] = oh.period_utc.dt.normalize()
    oh["hour"] = oh.period_utc.dt.hour
    want = {}
    for r, d in oh.groupby("respondent"):
        last = d.day.max()
        d = d.assign(age=(last - d.day).dt.days)
        d = d[d.age < 14]
        for h, g in d.groupby("hour"):
            w = 0.8 ** g.age
            wg = (w * g.gen).sum()
            want[(r, h)] = None if wg == 0 else (w * g.co2).sum() / (wg * 1000.0)
    got = jobs.forecast_hourly_intensity(spark, small).toPandas()
    assert len(got) == len(want)
    for _, row in got.iterrows():
        exp = want[(row.respondent, row.period_hour)]
        if exp is None:
            assert pd.isna(row.forecast_intensity)
        else:
            assert row.forecast_intensity == pytest.approx(exp, rel=1e-9)


def test_anomalies_match_brute_force(spark, small):
    raw = tables.generation_raw(spark, small).toPandas()
    raw["v"] = raw["value"].astype(float)
    want = set()
    for _, s in raw.groupby(["respondent", "fueltype"]):
        s = s.sort_values("period")
        for _, row in s.iterrows():
            prior = s[(s.period < row.period)
                      & (s.period >= row.period - pd.Timedelta(hours=24))].v
            if len(prior) < 6:
                continue
            mean, std = prior.mean(), prior.std(ddof=0)
            z = (row.v - mean) / max(std, abs(mean) * 0.05, 1.0)
            if abs(z) > 4:
                want.add(int(row.id))
    got = {int(r["id"]) for r in analytics.anomalous_readings(
        tables.generation_raw(spark, small)).select("id").collect()}
    assert got == want


def test_marginal_matches_brute_force(spark, small):
    oh = _operator_hours(spark, small).sort_values(["respondent", "period_utc"])
    got = jobs.marginal_intensity(spark, small).toPandas().set_index("respondent")
    for r, d in oh.groupby("respondent"):
        gap = d.period_utc.diff() == pd.Timedelta(hours=1)
        dc, dg = d.co2.diff()[gap], d.gen.diff()[gap]
        assert got.loc[r, "pairs"] == len(dc)
        if len(dc) >= 2 and dg.var() > 0:
            slope = np.polyfit(dg, dc, 1)[0]
            assert got.loc[r, "marginal_intensity"] == pytest.approx(slope / 1000.0, rel=1e-6)


def test_fuel_mix_pivot_matches_brute_force(spark, small):
    got = jobs.fuel_mix_pivot(spark, small).toPandas()
    e = jobs.row_emissions(spark, small).toPandas()
    e["gen"] = e["generation_mw"].astype(float)
    fuels = sorted(tables.fuel_factors(spark, small).toPandas().fuel_type_name)
    cols = {f: "gen_" + "".join(ch if ch.isalnum() else "_" for ch in f.lower()) for f in fuels}
    want = e.pivot_table(index=["period_utc", "respondent"], columns="fuel_type_name",
                         values="gen", aggfunc="sum")
    totals = e.groupby(["period_utc", "respondent"]).gen.sum()
    assert len(got) == len(totals)
    for _, row in got.iterrows():
        k = (row.period_utc, row.respondent)
        listed = 0.0
        for f, c in cols.items():
            exp = want.loc[k, f] if f in want.columns else float("nan")
            val = row[c]
            if pd.isna(exp):
                assert val is None or pd.isna(val)
            else:
                assert float(val) == pytest.approx(exp)
                listed += float(val)
        unlisted = 0.0 if row.gen_unlisted is None or pd.isna(row.gen_unlisted) else float(
            row.gen_unlisted)
        assert listed + unlisted == pytest.approx(float(row.total_generation_mw))
        assert float(row.total_generation_mw) == pytest.approx(totals.loc[k])
