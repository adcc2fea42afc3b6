-- One row per stop row and rule that it breaks.
WITH of_known_runs AS (SELECT * FROM downtime_events SEMI JOIN production_runs USING (run_id))
SELECT event_id, run_id, 'no_run' AS rule_name
FROM downtime_events ANTI JOIN production_runs USING (run_id)
UNION ALL
SELECT event_id, run_id, 'machine_differs'
FROM of_known_runs ANTI JOIN production_runs USING (run_id, machine_id)
WHERE machine_id IS NOT NULL
UNION ALL
SELECT event_id, run_id, 'date_differs'
FROM of_known_runs ANTI JOIN production_runs USING (run_id, production_date)
WHERE production_date IS NOT NULL
UNION ALL
SELECT event_id, run_id, 'bad_duration'
FROM downtime_events WHERE coalesce(duration_min, 0) < 1
