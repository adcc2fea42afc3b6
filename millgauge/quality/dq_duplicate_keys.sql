-- Repeated keys, with their rows and their distinct versions.
SELECT *
FROM (
    SELECT 'dim_operators', operator_id, count(*), count(DISTINCT t) FROM operators t GROUP BY 2
    UNION ALL
    SELECT 'fct_production', run_id, count(*), count(DISTINCT t)
    FROM ${stg_production_runs} t GROUP BY 2
    UNION ALL
    SELECT 'fct_downtime', event_id, count(*), count(DISTINCT t)
    FROM ${stg_downtime_events} t GROUP BY 2
) keys (model_name, key_value, n_rows, n_versions)
WHERE key_value IS NOT NULL AND n_rows > 1
