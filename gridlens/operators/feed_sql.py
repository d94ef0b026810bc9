"""Independent DuckDB statements of the archive queries, used to test them.

They run over the tables registered as views under their own names
(``feed_records``, ``pull_runs``, ``generation_raw``, ``landing_pages``).
"""

# Text records typed and given a rejection reason; run log once per run.
TYPED_CTE = r"""
runs AS (
    SELECT run_id, any_value(run_ts) AS run_ts, any_value(outcome) AS outcome,
           any_value(window_start) AS window_start, any_value(window_end) AS window_end
    FROM pull_runs GROUP BY run_id
),
ok AS (SELECT run_id, run_ts FROM runs WHERE outcome = 'ok'),
parsed AS (
    SELECT f.*,
           CASE WHEN regexp_full_match(f.period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}')
                THEN try_strptime(f.period, '%Y-%m-%dT%H') END AS t_period,
           CASE WHEN regexp_full_match(f.value, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
                THEN TRY_CAST(round(TRY_CAST(trim(f.value, ' ' || chr(9) || chr(10) || chr(11)
                                                       || chr(12) || chr(13))
                                             AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END
               AS t_value
    FROM feed_records f
),
typed AS (
    SELECT *,
           CASE WHEN period IS NULL OR respondent IS NULL OR respondent_name IS NULL
                     OR fueltype IS NULL OR type_name IS NULL OR value IS NULL
                     OR value_units IS NULL THEN 'missing'
                WHEN t_period IS NULL THEN 'bad_period'
                WHEN t_value IS NULL THEN 'bad_value'
                WHEN length(respondent) > 50 OR length(value_units) > 50 OR length(fueltype) > 10
                     OR length(respondent_name) > 255 OR length(type_name) > 255 THEN 'too_long'
           END AS reason
    FROM parsed
),
valid AS (
    SELECT ok.run_ts, t.run_id, t.page_no, t.row_no, CAST(t.t_period AS TIMESTAMP) AS period,
           t.respondent, t.respondent_name, t.fueltype, t.type_name, t.t_value AS value,
           t.value_units
    FROM typed t JOIN ok USING (run_id) WHERE t.reason IS NULL
)"""

NORMALIZE_FEED_RECORDS_SQL = f"""WITH {TYPED_CTE}
SELECT run_id, page_no, row_no, CAST(t_period AS TIMESTAMP) AS period, respondent,
       respondent_name, fueltype, type_name, t_value AS value, value_units
FROM typed"""

VALIDATE_FEED_RECORDS_SQL = f"""WITH {TYPED_CTE}
SELECT run_id, page_no, row_no, reason FROM typed"""

QUARANTINE_INVALID_RECORDS_SQL = f"""WITH {TYPED_CTE}
SELECT t.run_id, r.run_ts, t.page_no, t.row_no, t.period, t.respondent, t.respondent_name,
       t.fueltype, t.type_name, t.value, t.value_units, t.reason
FROM typed t LEFT JOIN runs r USING (run_id) WHERE t.reason IS NOT NULL"""

LOAD_METRICS_SQL = f"""WITH {TYPED_CTE}
SELECT f.run_id, f.row_count, r.window_start, r.window_end
FROM (SELECT run_id, COUNT(*) AS row_count FROM feed_records GROUP BY run_id) f
LEFT JOIN runs r USING (run_id)"""

DUPLICATE_KEYS_IN_RUN_SQL = """
SELECT run_id, period, respondent, fueltype, COUNT(*) AS copies,
       COUNT(DISTINCT {'n': respondent_name, 't': type_name, 'v': value, 'u': value_units}) = 1
           AS identical
FROM feed_records GROUP BY run_id, period, respondent, fueltype HAVING COUNT(*) >= 2"""

# Upserted raw table without the open-valued id column (ids are checked apart).
UPSERT_WITHOUT_ID_SQL = f"""WITH {TYPED_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period, respondent, fueltype
                                 ORDER BY run_ts DESC, run_id DESC, page_no DESC, row_no DESC) AS rn,
           MIN(run_ts) OVER (PARTITION BY period, respondent, fueltype) AS first_seen
    FROM valid
),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT COALESCE(g.period, l.period) AS period, COALESCE(g.respondent, l.respondent) AS respondent,
       CASE WHEN l.period IS NOT NULL THEN l.respondent_name ELSE g.respondent_name END
           AS respondent_name,
       COALESCE(g.fueltype, l.fueltype) AS fueltype,
       CASE WHEN l.period IS NOT NULL THEN l.type_name ELSE g.type_name END AS type_name,
       CASE WHEN l.period IS NOT NULL THEN l.value ELSE g.value END AS value,
       CASE WHEN l.period IS NOT NULL THEN l.value_units ELSE g.value_units END AS value_units,
       CASE WHEN g.id IS NOT NULL THEN g.created_at ELSE l.first_seen END AS created_at
FROM generation_raw g
FULL OUTER JOIN latest l
  ON g.period = l.period AND g.respondent = l.respondent AND g.fueltype = l.fueltype"""

STAMP_IDENTITY_WITHOUT_ID_SQL = f"""WITH {TYPED_CTE}
SELECT v.period, v.respondent, v.fueltype, MIN(v.run_ts) AS created_at
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM generation_raw g WHERE g.period = v.period
                  AND g.respondent = v.respondent AND g.fueltype = v.fueltype)
GROUP BY ALL"""

REVISION_HISTORY_SQL = f"""WITH {TYPED_CTE},
seq AS (
    SELECT *, lag(value) OVER (PARTITION BY period, respondent, fueltype
                               ORDER BY run_ts, run_id, page_no, row_no) AS prev
    FROM valid
)
SELECT period, respondent, fueltype, COUNT(DISTINCT run_id) AS pulls,
       COUNT(DISTINCT value) AS distinct_values,
       arg_min(value, (run_ts, run_id, page_no, row_no)) AS first_value,
       arg_max(value, (run_ts, run_id, page_no, row_no)) AS last_value,
       COUNT(*) FILTER (WHERE prev IS NOT NULL AND value <> prev) AS changes
FROM seq GROUP BY ALL"""

LATE_ARRIVALS_SQL = f"""WITH {TYPED_CTE},
firsts AS (SELECT period, respondent, fueltype, MIN(run_ts) AS first_seen FROM valid GROUP BY ALL),
fresh AS (
    SELECT f.* FROM firsts f
    WHERE NOT EXISTS (SELECT 1 FROM generation_raw g WHERE g.period = f.period
                      AND g.respondent = f.respondent AND g.fueltype = f.fueltype)
)
SELECT *, (epoch_us(first_seen) - epoch_us(period)) / 3600000000.0 AS lag_hours
FROM fresh WHERE (epoch_us(first_seen) - epoch_us(period)) / 3600000000.0 > 24"""

RUN_CHANGE_SUMMARY_SQL = f"""WITH {TYPED_CTE},
counts AS (
    SELECT t.run_id, ok.run_ts, COUNT(*) AS records, COUNT(t.reason) AS invalid
    FROM typed t JOIN ok USING (run_id) GROUP BY ALL
),
per_run AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY period, respondent, fueltype, run_id
                                     ORDER BY page_no DESC, row_no DESC) AS rn
        FROM valid) WHERE rn = 1
),
seq AS (
    SELECT *, lag(run_id) OVER w AS p_run, lag(respondent_name) OVER w AS p_name,
           lag(type_name) OVER w AS p_type, lag(value) OVER w AS p_value,
           lag(value_units) OVER w AS p_units
    FROM per_run WINDOW w AS (PARTITION BY period, respondent, fueltype ORDER BY run_ts, run_id)
),
cmp AS (
    SELECT s.run_id,
           CASE WHEN s.p_run IS NOT NULL THEN
                    CASE WHEN s.respondent_name IS NOT DISTINCT FROM s.p_name
                          AND s.type_name IS NOT DISTINCT FROM s.p_type
                          AND s.value IS NOT DISTINCT FROM s.p_value
                          AND s.value_units IS NOT DISTINCT FROM s.p_units
                         THEN 'unchanged' ELSE 'updated' END
                WHEN g.id IS NULL THEN 'inserted'
                WHEN s.respondent_name IS NOT DISTINCT FROM g.respondent_name
                 AND s.type_name IS NOT DISTINCT FROM g.type_name
                 AND s.value IS NOT DISTINCT FROM g.value
                 AND s.value_units IS NOT DISTINCT FROM g.value_units THEN 'unchanged'
                ELSE 'updated' END AS status
    FROM seq s LEFT JOIN generation_raw g
      ON g.period = s.period AND g.respondent = s.respondent AND g.fueltype = s.fueltype
)
SELECT c.run_id, c.run_ts, c.records, c.invalid,
       COALESCE(SUM(CASE WHEN status = 'inserted' THEN 1 ELSE 0 END), 0) AS inserted,
       COALESCE(SUM(CASE WHEN status = 'updated' THEN 1 ELSE 0 END), 0) AS updated,
       COALESCE(SUM(CASE WHEN status = 'unchanged' THEN 1 ELSE 0 END), 0) AS unchanged
FROM counts c LEFT JOIN cmp USING (run_id) GROUP BY c.run_id, c.run_ts, c.records, c.invalid"""

APPROX_DISTINCT_KEYS_EXACT_SQL = """
SELECT run_id,
       COUNT(DISTINCT {'p': period, 'r': respondent, 'f': fueltype}) AS approx_keys,
       COUNT(*) AS rows
FROM feed_records GROUP BY run_id"""

LANDING_PAGE_AUDIT_SQL = """
WITH pages AS (
    SELECT run_id, page_no, COUNT(*) AS copies, any_value(body) AS body
    FROM landing_pages GROUP BY run_id, page_no
),
j AS (
    SELECT run_id, page_no, copies, CASE WHEN json_valid(body) THEN body END AS doc FROM pages
),
k AS (
    SELECT *, doc IS NOT NULL AND json_type(doc, '$.response.data') = 'ARRAY' AS parse_ok,
           json_extract_string(doc, '$.response.total') AS total_text
    FROM j
)
SELECT run_id, page_no, copies, parse_ok,
       CASE WHEN parse_ok THEN CAST(json_array_length(doc, '$.response.data') AS INTEGER) END
           AS records,
       CASE WHEN regexp_full_match(total_text, '\\s*[+-]?[0-9]+\\s*')
            THEN TRY_CAST(trim(total_text) AS BIGINT) END AS claimed_total
FROM k"""

ARCHIVE_PULL_RECORDS_SQL = """
SELECT f.* FROM feed_records f
WHERE f.run_id IN (SELECT run_id FROM pull_runs WHERE outcome = 'ok')"""

INVALID_REASONS_BY_RUN_SQL = f"""WITH {TYPED_CTE}
SELECT t.run_id, r.run_ts, t.reason, COUNT(*) AS records
FROM typed t LEFT JOIN runs r USING (run_id) WHERE t.reason IS NOT NULL GROUP BY ALL"""
