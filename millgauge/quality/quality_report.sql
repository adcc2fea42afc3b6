-- The violations of each of the 24 declared tests.
WITH keys (model_name, column_name, value) AS (
    SELECT 'dim_machines', 'machine_id', machine_id FROM machines
    UNION ALL SELECT 'dim_products', 'product_id', product_id FROM products
    UNION ALL SELECT 'dim_operators', 'operator_id', operator_id FROM operators
    UNION ALL SELECT 'dim_shifts', 'shift_id', shift_id FROM shifts
    UNION ALL SELECT 'dim_downtime_reasons', 'reason_id', reason_id FROM downtime_reasons
    UNION ALL SELECT 'dim_dates', 'date_day', date_day::VARCHAR FROM ${dim_dates}
    UNION ALL SELECT 'fct_production', 'run_id', run_id FROM production_runs
    UNION ALL SELECT 'fct_downtime', 'event_id', event_id FROM downtime_events
), key_columns (model_name, column_name) AS (
    VALUES ('dim_machines', 'machine_id'), ('dim_products', 'product_id'),
           ('dim_operators', 'operator_id'), ('dim_shifts', 'shift_id'),
           ('dim_downtime_reasons', 'reason_id'), ('dim_dates', 'date_day'),
           ('fct_production', 'run_id'), ('fct_downtime', 'event_id')
), foreign_keys (model_name, column_name) AS (
    VALUES ('fct_production', 'machine_id'), ('fct_production', 'product_id'),
           ('fct_production', 'operator_id'), ('fct_downtime', 'machine_id'),
           ('fct_downtime', 'reason_id')
), key_counts AS (
    SELECT *
    FROM key_columns
    LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (model_name, column_name)
), outcomes (model_name, column_name, test_name, n) AS (
    SELECT model_name, column_name, 'unique', count(value) FILTER (n > 1)
    FROM key_counts GROUP BY 1, 2
    UNION ALL
    SELECT model_name, column_name, 'not_null', sum(n) FILTER (value IS NULL)
    FROM key_counts GROUP BY 1, 2
    UNION ALL
    SELECT 'fct_production', 'machine_id', 'not_null', count(*) - count(machine_id)
    FROM production_runs
    UNION ALL
    SELECT 'fct_production', 'oee', 'not_null', count(*) - count(oee)
    FROM ${measured_runs}
    UNION ALL
    SELECT 'dim_downtime_reasons', 'reason_category', 'accepted_values', count(*)
    FROM ${dq_unaccepted_categories}
    UNION ALL
    SELECT model_name, column_name, 'relationships', sum(n_rows)
    FROM foreign_keys LEFT JOIN ${dq_orphan_keys} USING (model_name, column_name) GROUP BY 1, 2
)
SELECT model_name, column_name, test_name,
       coalesce(n, 0)::BIGINT AS n_violations,
       n_violations = 0 AS passed
FROM outcomes
