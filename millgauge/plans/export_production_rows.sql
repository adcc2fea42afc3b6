-- The production fact as it returns from CSV, where empty ids become null.
SELECT * REPLACE (
    nullif(run_id, '') AS run_id,
    nullif(shift_id, '') AS shift_id,
    nullif(machine_id, '') AS machine_id,
    nullif(product_id, '') AS product_id,
    nullif(operator_id, '') AS operator_id
)
FROM ${fct_production}
