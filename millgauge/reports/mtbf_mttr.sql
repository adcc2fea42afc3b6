-- Mean time between failures and to repair per listed machine.
SELECT *,
       run_time_min / nullif(n_failures, 0) AS mtbf_min,
       failure_min / nullif(n_failures, 0) AS mttr_min
FROM (
    SELECT m.machine_id,
           (SELECT coalesce(sum(run_time_min), 0)::BIGINT
            FROM production_runs WHERE machine_id = m.machine_id) AS run_time_min,
           count(s.machine_id) AS n_failures,
           coalesce(sum(duration_min), 0)::BIGINT AS failure_min
    FROM machines m
    LEFT JOIN ${categorized_stops} s ON s.machine_id = m.machine_id AND is_unplanned
    GROUP BY m.machine_id
)
