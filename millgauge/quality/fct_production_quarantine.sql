-- Every run row with the tests that it fails and the table that it goes to.
WITH checked AS (
    SELECT run_id, production_date, machine_id,
           nullif(concat_ws(
               ',',
               if(run_id IS NULL, 'null_run_id', NULL),
               if(count(run_id) OVER (PARTITION BY run_id) > 1, 'repeated_run_id', NULL),
               if(machine_id IS NULL, 'null_machine', NULL),
               if(machine_id IS NOT NULL AND NOT is_listed, 'unknown_machine', NULL),
               if(product_id IS NOT NULL
                      AND NOT EXISTS (FROM products WHERE product_id = r.product_id),
                  'unknown_product', NULL),
               if(operator_id IS NOT NULL
                      AND NOT EXISTS (FROM operators WHERE operator_id = r.operator_id),
                  'unknown_operator', NULL),
               if(oee IS NULL, 'null_oee', NULL)), '') AS failed_tests
    FROM ${measured_runs} r
)
SELECT *, if(failed_tests IS NULL, 'published', 'quarantined') AS destination
FROM checked
