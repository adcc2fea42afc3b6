-- Runs whose performance is 1 by default or by the cap, per machine id and cause.
SELECT machine_id,
       cause,
       count(*) AS n_runs,
       count(*) / max(n_of_machine) AS share_of_runs,
       max(speed) FILTER (cause = 'capped') AS max_speed_ratio
FROM (
    SELECT machine_id,
           count(*) OVER (PARTITION BY machine_id) AS n_of_machine,
           total_count * ideal_cycle_time_sec / nullif(run_time_min * 60, 0) AS speed,
           CASE WHEN NOT is_listed THEN 'unknown_machine'
                WHEN coalesce(ideal_cycle_time_sec, 0) = 0 THEN 'no_cycle_time'
                WHEN coalesce(run_time_min, 0) = 0 THEN 'no_run_time'
                WHEN total_count IS NULL THEN 'no_count'
                WHEN speed > 1 THEN 'capped' END AS cause
    FROM ${measured_runs}
)
WHERE cause IS NOT NULL
GROUP BY machine_id, cause
