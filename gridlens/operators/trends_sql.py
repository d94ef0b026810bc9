"""Independent DuckDB statements of the trend and ranking queries."""

from gridlens.operators.marts_sql import (
    DAILY_INTENSITY_SQL,
    FUEL_SHARE_BY_DAY_SQL,
    HOURLY_INTENSITY_SQL,
)

_OPERATOR_HOURS = f"""WITH oh AS (
    SELECT respondent, period_utc, SUM(co2_grams) AS co2, SUM(generation_mw) AS generation
    FROM emissions GROUP BY ALL
)"""


def _ratio(co2: str, gen: str) -> str:
    return f"CASE WHEN {gen} <> 0 THEN CAST({co2} AS DOUBLE) / (CAST({gen} AS DOUBLE) * 1000.0) END"


TRAILING_24H_INTENSITY_SQL = f"""{_OPERATOR_HOURS},
t AS (
    SELECT respondent, period_utc,
           COUNT(*) OVER w AS hours_present, SUM(co2) OVER w AS c, SUM(generation) OVER w AS g
    FROM oh
    WINDOW w AS (PARTITION BY respondent ORDER BY period_utc
                 RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
)
SELECT respondent, period_utc, CAST(hours_present AS INTEGER) AS hours_present,
       {_ratio('c', 'g')} AS trailing_intensity
FROM t"""

INTENSITY_DAY_OVER_DAY_SQL = f"""{_OPERATOR_HOURS},
i AS (SELECT respondent, period_utc, {_ratio('co2', 'generation')} AS intensity FROM oh)
SELECT a.respondent, a.period_utc, a.intensity, b.intensity AS prev_intensity,
       a.intensity - b.intensity AS change
FROM i a LEFT JOIN i b
  ON a.respondent = b.respondent AND b.period_utc = a.period_utc - INTERVAL 24 HOUR"""

FUEL_MIX_SHIFT_SQL = f"""WITH s AS ({FUEL_SHARE_BY_DAY_SQL})
SELECT a.respondent, a.day, a.fuel_type_name, a.generation_share,
       b.generation_share AS prev_share, a.generation_share - b.generation_share AS share_change
FROM s a LEFT JOIN s b
  ON a.respondent = b.respondent AND a.fuel_type_name = b.fuel_type_name
 AND b.day = a.day - INTERVAL 1 DAY"""

CLEANEST_HOURS_SQL = f"""WITH h AS ({HOURLY_INTENSITY_SQL}),
r AS (
    SELECT respondent, CAST(period_utc AS DATE) AS day, period_utc, respondent_name,
           carbon_intensity_g_per_kwh,
           row_number() OVER (PARTITION BY respondent, CAST(period_utc AS DATE)
                              ORDER BY carbon_intensity_g_per_kwh, period_utc,
                                       respondent_name COLLATE "C") AS rank
    FROM h WHERE total_generation_mw > 0
)
SELECT respondent, day, CAST(rank AS INTEGER) AS rank, period_utc, respondent_name,
       carbon_intensity_g_per_kwh
FROM r WHERE rank <= 3"""

CLEANEST_WINDOW_SQL = f"""{_OPERATOR_HOURS},
w AS (
    SELECT a.respondent, CAST(a.period_utc AS DATE) AS day, a.period_utc AS start_period,
           SUM(b.co2) AS c, SUM(b.generation) AS g, COUNT(*) AS n, MIN(b.generation) AS min_g
    FROM oh a JOIN oh b
      ON a.respondent = b.respondent AND b.period_utc >= a.period_utc
     AND b.period_utc < a.period_utc + INTERVAL 4 HOUR
     AND CAST(b.period_utc AS DATE) = CAST(a.period_utc AS DATE)
    GROUP BY ALL
),
ok AS (SELECT *, {_ratio('c', 'g')} AS window_intensity FROM w WHERE n = 4 AND min_g > 0)
SELECT respondent, day, arg_min(start_period, (window_intensity, start_period)) AS start_period,
       MIN(window_intensity) AS window_intensity
FROM ok GROUP BY respondent, day"""

RESPONDENT_DAILY_RANKING_SQL = f"""WITH d AS ({DAILY_INTENSITY_SQL})
SELECT day, respondent, carbon_intensity_g_per_kwh,
       CAST(rank() OVER (PARTITION BY day ORDER BY carbon_intensity_g_per_kwh) AS INTEGER) AS rank
FROM d WHERE total_generation_mw > 0"""
