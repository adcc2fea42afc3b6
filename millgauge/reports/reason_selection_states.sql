-- Which machines, products, operators and shifts have a run that reason D207 stopped.
WITH held AS (
    UNPIVOT (SELECT run_id, machine_id, product_id, operator_id, shift_id FROM production_runs)
    ON machine_id, product_id, operator_id, shift_id INTO NAME field_name VALUE field_value
), known AS (
    SELECT field_name, field_value, run_id FROM held
    UNION ALL SELECT 'machine_id', machine_id, NULL FROM machines
    UNION ALL SELECT 'product_id', product_id, NULL FROM products
    UNION ALL SELECT 'operator_id', operator_id, NULL FROM operators
    UNION ALL SELECT 'shift_id', shift_id, NULL FROM shifts
)
SELECT field_name,
       field_value,
       count(DISTINCT e.run_id) AS n_runs,
       if(n_runs > 0, 'possible', 'excluded') AS selection_state
FROM known
LEFT JOIN downtime_events e ON e.run_id = known.run_id AND reason_id = 'D207'
WHERE field_value IS NOT NULL
GROUP BY field_name, field_value
