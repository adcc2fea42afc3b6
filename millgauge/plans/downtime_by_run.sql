-- Total, planned and unplanned stop minutes per run id.
SELECT run_id,
       coalesce(sum(duration_min), 0)::BIGINT AS downtime_min,
       coalesce(sum(duration_min) FILTER (is_planned), 0)::BIGINT AS planned_downtime_min,
       coalesce(sum(duration_min) FILTER (is_unplanned), 0)::BIGINT AS unplanned_downtime_min
FROM ${categorized_stops}
WHERE run_id IS NOT NULL
GROUP BY run_id
