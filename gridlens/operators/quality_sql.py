"""Independent DuckDB statements of the checks and slices, used to test them."""

from gridlens.operators.marts_sql import STAGING_CTE, HOURLY_INTENSITY_SQL

CHECK_NOT_NULL_SQL = """
SELECT column_name, failures FROM (
    SELECT COUNT(*) FILTER (WHERE id IS NULL) AS id,
           COUNT(*) FILTER (WHERE period IS NULL) AS period,
           COUNT(*) FILTER (WHERE respondent IS NULL) AS respondent,
           COUNT(*) FILTER (WHERE respondent_name IS NULL) AS respondent_name,
           COUNT(*) FILTER (WHERE fueltype IS NULL) AS fueltype,
           COUNT(*) FILTER (WHERE type_name IS NULL) AS type_name,
           COUNT(*) FILTER (WHERE value IS NULL) AS value,
           COUNT(*) FILTER (WHERE value_units IS NULL) AS value_units,
           COUNT(*) FILTER (WHERE created_at IS NULL) AS created_at
    FROM generation_raw
) UNPIVOT (failures FOR column_name IN (id, period, respondent, respondent_name, fueltype,
                                        type_name, value, value_units, created_at))"""

CHECK_UNIQUE_SQL = """
SELECT 'id' AS column_name, COUNT(*) AS failures FROM (
    SELECT id FROM generation_raw WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT COUNT(*) AS failures FROM (
    SELECT period, respondent, fueltype FROM feed_records
    GROUP BY period, respondent, fueltype HAVING COUNT(*) > 1)"""


def _nn(rel: str, src: str, col: str, severity: str = "error") -> str:
    bad = "'fail'" if severity == "error" else "'warn'"
    return (f"SELECT '{rel}' AS relation, 'not_null' AS check_name, '{col}' AS columns, "
            f"'{severity}' AS severity, COUNT(*) FILTER (WHERE {col} IS NULL) AS failures, "
            f"CASE WHEN COUNT(*) FILTER (WHERE {col} IS NULL) = 0 THEN 'pass' ELSE {bad} END "
            f"AS status FROM {src}")


def _uq(rel: str, src: str, col: str) -> str:
    return (f"SELECT '{rel}', 'unique', '{col}', 'error', COUNT(*), "
            f"CASE WHEN COUNT(*) = 0 THEN 'pass' ELSE 'fail' END FROM "
            f"(SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1)")


QUALITY_REPORT_SQL = f"""WITH {STAGING_CTE}
{_nn('raw', 'generation_raw', 'period')}
UNION ALL {_nn('raw', 'generation_raw', 'respondent')}
UNION ALL {_uq('factors', 'fuel_factors', 'fuel_type_name')}
UNION ALL {_nn('factors', 'fuel_factors', 'fuel_type_name')}
UNION ALL {_nn('factors', 'fuel_factors', 'emissions_factor_gco2_per_kwh')}
UNION ALL {_uq('staging', 'staging', 'energy_data_id')}
UNION ALL {_nn('staging', 'staging', 'energy_data_id')}
UNION ALL {_nn('staging', 'staging', 'period_utc')}
UNION ALL {_nn('staging', 'staging', 'respondent')}
UNION ALL {_nn('staging', 'staging', 'fuel_type')}
UNION ALL {_nn('staging', 'staging', 'generation_mw')}
UNION ALL SELECT 'staging', 'unique_combination', 'period_utc,respondent,fuel_type', 'error',
       COUNT(*), CASE WHEN COUNT(*) = 0 THEN 'pass' ELSE 'fail' END
       FROM (SELECT 1 FROM staging GROUP BY period_utc, respondent, fuel_type HAVING COUNT(*) > 1)
UNION ALL {_uq('emissions', 'emissions', 'energy_data_id')}
UNION ALL {_nn('emissions', 'emissions', 'energy_data_id')}
UNION ALL {_nn('emissions', 'emissions', 'period_utc')}
UNION ALL {_nn('emissions', 'emissions', 'respondent')}
UNION ALL {_nn('emissions', 'emissions', 'fuel_type')}
UNION ALL {_nn('emissions', 'emissions', 'fuel_type_name')}
UNION ALL {_nn('emissions', 'emissions', 'co2_grams')}
UNION ALL {_nn('emissions', 'emissions', 'emissions_factor_gco2_per_kwh', 'warn')}"""

CHECK_FRESHNESS_SQL = """
WITH n AS (SELECT MAX(run_ts) AS now FROM pull_runs),
m AS (SELECT MAX(created_at) AS newest_loaded_at FROM generation_raw),
a AS (SELECT newest_loaded_at, (epoch_us(now) - epoch_us(newest_loaded_at)) / 3600000000.0 AS age_hours
      FROM m, n)
SELECT newest_loaded_at, age_hours,
       CASE WHEN newest_loaded_at IS NULL OR age_hours > 24 THEN 'error'
            WHEN age_hours > 12 THEN 'warn' ELSE 'pass' END AS status
FROM a"""

CHECK_INTENSITY_BOUNDS_SQL = f"""
SELECT COUNT(carbon_intensity_g_per_kwh) AS checked,
       COUNT(*) FILTER (WHERE carbon_intensity_g_per_kwh < 0 OR carbon_intensity_g_per_kwh > 1.5)
           AS failures,
       COUNT(*) FILTER (WHERE carbon_intensity_g_per_kwh IS NULL) AS null_intensity
FROM ({HOURLY_INTENSITY_SQL})"""

CHECK_IMPUTATION_SQL = f"""SELECT fuel_type_name, COUNT(*) AS rows, SUM(generation_mw) AS generation_mw,
       COUNT(DISTINCT respondent) AS respondents
FROM emissions WHERE is_emissions_factor_imputed GROUP BY fuel_type_name"""

CHECK_ACCEPTED_FUELS_SQL = """
SELECT type_name, COUNT(*) AS rows, SUM(value) AS generation_mw
FROM generation_raw g
WHERE NOT EXISTS (SELECT 1 FROM fuel_factors f WHERE f.fuel_type_name = g.type_name)
GROUP BY type_name"""

UNIT_MISMATCH_CHECK_SQL = """
SELECT respondent, fueltype, value_units, COUNT(*) AS rows, MIN(period) AS first_period,
       MAX(period) AS last_period
FROM generation_raw WHERE value_units IS DISTINCT FROM 'MW' GROUP BY ALL"""

NEGATIVE_GENERATION_REPORT_SQL = """
SELECT respondent, type_name, COUNT(*) AS negative_rows, SUM(value) AS negative_mw,
       MIN(value) AS min_value
FROM generation_raw WHERE value < 0 GROUP BY ALL"""

RESPONDENT_NAME_CHANGES_SQL = """
WITH multi AS (
    SELECT respondent FROM generation_raw GROUP BY respondent
    HAVING COUNT(DISTINCT respondent_name) >= 2
)
SELECT respondent, respondent_name, COUNT(*) AS rows, MIN(period) AS first_period,
       MAX(period) AS last_period
FROM generation_raw WHERE respondent IN (SELECT respondent FROM multi) GROUP BY ALL"""

FUEL_CATALOG_SQL = """
SELECT fueltype, type_name, COUNT(DISTINCT respondent) AS respondents, COUNT(*) AS rows,
       MIN(period) AS first_period, MAX(period) AS last_period,
       type_name IN (SELECT fuel_type_name FROM fuel_factors) AS has_factor
FROM generation_raw GROUP BY ALL"""

RESPONDENT_HOUR_SLICE_SQL = """
SELECT * FROM generation_raw
WHERE respondent_name = 'Meridian Interchange Authority, Inc.' AND hour(period) = 2"""

FUEL_HOURS_SLICE_SQL = """
SELECT * FROM generation_raw WHERE type_name = 'Solar' AND hour(period) BETWEEN 17 AND 23"""

SLICE_COUNT_SQL = f"""
SELECT COUNT(*) AS matching_rows, GREATEST(COUNT(*) - 20, 0) AS beyond_preview
FROM ({FUEL_HOURS_SLICE_SQL})"""

PREVIEW_SLICE_SQL = f"""
SELECT * FROM ({FUEL_HOURS_SLICE_SQL})
ORDER BY period, respondent COLLATE "C", fueltype COLLATE "C" LIMIT 20"""

SNAPSHOT_RAW_SQL = """
SELECT period, respondent, respondent_name, fueltype, type_name, value, value_units
FROM generation_raw ORDER BY period, respondent, fueltype"""

ROLLING_WINDOW_SQL = """
WITH e AS (SELECT date_trunc('hour', MAX(period)) AS hi FROM generation_raw)
SELECT g.* FROM generation_raw g, e
WHERE g.period BETWEEN e.hi - INTERVAL 60 DAY AND e.hi"""

COVERAGE_GAPS_SQL = """
WITH s AS (
    SELECT DISTINCT respondent, fueltype, period FROM generation_raw WHERE period IS NOT NULL
),
n AS (
    SELECT *, lead(period) OVER (PARTITION BY respondent, fueltype ORDER BY period) AS nxt FROM s
)
SELECT respondent, fueltype, period + INTERVAL 1 HOUR AS gap_start,
       nxt - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(nxt) - epoch(period)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM n WHERE nxt > period + INTERVAL 1 HOUR"""

FUEL_SERIES_ISLANDS_SQL = """
WITH s AS (
    SELECT DISTINCT respondent, fueltype, period FROM generation_raw WHERE period IS NOT NULL
),
g AS (
    SELECT *, CAST(epoch(period) / 3600 AS BIGINT)
              - row_number() OVER (PARTITION BY respondent, fueltype ORDER BY period) AS grp
    FROM s
)
SELECT respondent, fueltype, MIN(period) AS island_start, MAX(period) AS island_end,
       COUNT(*) AS hours
FROM g GROUP BY respondent, fueltype, grp"""

IMPUTATION_EXPOSURE_SQL = f"""WITH d AS (
    SELECT respondent, CAST(period_utc AS DATE) AS day, COUNT(*) AS rows,
           COUNT(*) FILTER (WHERE is_emissions_factor_imputed) AS imputed_rows,
           SUM(generation_mw) AS generation_mw,
           COALESCE(SUM(generation_mw) FILTER (WHERE is_emissions_factor_imputed), 0)
               AS imputed_generation_mw,
           COALESCE(SUM(co2_grams) FILTER (WHERE is_emissions_factor_imputed), 0)
               AS imputed_co2_grams
    FROM emissions GROUP BY ALL
)
SELECT *, CASE WHEN generation_mw <> 0
               THEN CAST(imputed_generation_mw AS DOUBLE) / CAST(generation_mw AS DOUBLE) END
          AS imputed_share
FROM d"""
