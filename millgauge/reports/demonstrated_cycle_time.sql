-- The best-tenth and median cycle of each listed machine with each product.
SELECT machine_id,
       product_id,
       len(cycles) AS n_runs,
       cycles[(n_runs + 9) // 10] AS best_cycle_sec,
       cycles[(n_runs + 1) // 2] AS median_cycle_sec,
       ideal_cycle_time_sec,
       coalesce(ideal_cycle_time_sec NOT BETWEEN 1 AND best_cycle_sec, true) AS needs_review
FROM (
    SELECT machine_id, product_id, list_sort(list(run_time_min * 60 / total_count)) AS cycles
    FROM production_runs
    WHERE product_id IS NOT NULL AND run_time_min > 0 AND total_count > 0
    GROUP BY ALL
)
JOIN machines USING (machine_id)
WHERE n_runs >= 10
