-- Shifts in which one machine has several run ids.
SELECT machine_id, production_date, shift_id,
       count(DISTINCT run_id) AS n_run_ids,
       min(run_id) AS first_run_id,
       max(run_id) AS last_run_id
FROM production_runs
WHERE machine_id IS NOT NULL AND production_date IS NOT NULL AND shift_id IS NOT NULL
GROUP BY ALL
HAVING n_run_ids > 1
