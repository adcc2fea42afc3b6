-- Each machine's running minutes since its last service.
SELECT machine_id,
       last_service_date,
       coalesce(sum(run_time_min) FILTER ((production_date <= last_service_date) IS NOT TRUE), 0)
           ::BIGINT AS run_min_since,
       run_min_since >= 20000 AS is_due
FROM (FROM production_runs WHERE production_date IS NOT NULL)
FULL JOIN (
    SELECT machine_id, max(production_date) AS last_service_date
    FROM downtime_events
    WHERE reason_id = 'D100' AND production_date IS NOT NULL
    GROUP BY machine_id
) USING (machine_id)
WHERE machine_id IS NOT NULL
GROUP BY machine_id, last_service_date
