-- Foreign-key values without a parent row.
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'fct_production', 'machine_id', machine_id
    FROM production_runs ANTI JOIN machines USING (machine_id)
    UNION ALL SELECT 'fct_production', 'product_id', product_id
    FROM production_runs ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'fct_production', 'operator_id', operator_id
    FROM production_runs ANTI JOIN operators USING (operator_id)
    UNION ALL SELECT 'fct_production', 'shift_id', shift_id
    FROM production_runs ANTI JOIN shifts USING (shift_id)
    UNION ALL SELECT 'fct_downtime', 'machine_id', machine_id
    FROM downtime_events ANTI JOIN machines USING (machine_id)
    UNION ALL SELECT 'fct_downtime', 'reason_id', reason_id
    FROM downtime_events ANTI JOIN downtime_reasons USING (reason_id)
    UNION ALL SELECT 'fct_downtime', 'run_id', run_id
    FROM downtime_events ANTI JOIN production_runs USING (run_id)
    UNION ALL SELECT 'dim_operators', 'shift_id', shift_id
    FROM operators ANTI JOIN shifts USING (shift_id)
) orphans (model_name, column_name, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
