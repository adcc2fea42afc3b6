-- Runs, good pieces and mean oee per machine id and production date.
SELECT machine_id,
       production_date,
       count(*) AS n_runs,
       coalesce(sum(good_count), 0)::BIGINT AS good_count,
       avg(oee) AS mean_oee,
       sum(points - 8500) >= 0 AS meets_target
FROM ${measured_runs}
WHERE machine_id IS NOT NULL AND production_date IS NOT NULL
GROUP BY ALL
