-- One row per source row and not-null test that it fails.
SELECT 'dim_operators' AS model_name, 'operator_id' AS column_name, operator_id AS row_id,
       NULL::DATE AS production_date, NULL::VARCHAR AS cause
FROM operators WHERE operator_id IS NULL
UNION ALL
SELECT 'fct_downtime', 'event_id', event_id, production_date, NULL
FROM downtime_events WHERE event_id IS NULL
UNION ALL
SELECT 'fct_production', 'run_id', run_id, production_date, NULL
FROM production_runs WHERE run_id IS NULL
UNION ALL
SELECT 'fct_production', 'machine_id', run_id, production_date, NULL
FROM production_runs WHERE machine_id IS NULL
UNION ALL
SELECT 'fct_production', 'oee', run_id, production_date,
       CASE WHEN availability IS NULL AND quality IS NULL THEN 'both'
            WHEN availability IS NULL THEN 'availability'
            ELSE 'quality' END
FROM ${measured_runs} WHERE oee IS NULL
