-- Each listed or used machine id against the 85% target.
SELECT machine_id, machine_name, production_line, coalesce(n_runs, 0) AS n_runs,
       mean_availability, mean_performance, mean_quality, mean_oee, meets_target, share_at_target
FROM machines
FULL JOIN (
    SELECT machine_id,
           count(*) AS n_runs,
           avg(availability) AS mean_availability,
           avg(performance) AS mean_performance,
           avg(quality) AS mean_quality,
           avg(oee) AS mean_oee,
           sum(points - 8500) >= 0 AS meets_target,
           avg((points >= 8500)::INTEGER) AS share_at_target
    FROM ${measured_runs}
    GROUP BY machine_id
) USING (machine_id)
