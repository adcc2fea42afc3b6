-- One row per run row and rule that it breaks.
SELECT run_id, 'time_balance' AS rule_name,
       planned_time_min - coalesce(downtime_min, 0) AS expected, run_time_min AS actual
FROM production_runs LEFT JOIN ${downtime_by_run} USING (run_id) WHERE expected <> actual
UNION ALL
SELECT run_id, 'count_balance', total_count - good_count, scrap_count
FROM production_runs WHERE total_count - good_count <> scrap_count
UNION ALL
SELECT run_id, 'good_over_total', total_count, good_count
FROM production_runs WHERE good_count > total_count
UNION ALL
SELECT run_id, 'negative_value', 0,
       list_min([planned_time_min, run_time_min, total_count, good_count, scrap_count]) AS smallest
FROM production_runs WHERE smallest < 0
UNION ALL
SELECT run_id, 'operator_shift', NULL, NULL
FROM production_runs r
SEMI JOIN operators listed USING (operator_id)
ANTI JOIN operators home USING (operator_id, shift_id)
WHERE r.shift_id IS NOT NULL
