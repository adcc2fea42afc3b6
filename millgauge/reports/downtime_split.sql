-- Planned, unplanned and other stop minutes per machine id.
SELECT machine_id,
       count(*) AS n_stops,
       coalesce(sum(duration_min), 0)::BIGINT AS downtime_min,
       coalesce(sum(duration_min) FILTER (is_planned), 0)::BIGINT AS planned_min,
       coalesce(sum(duration_min) FILTER (is_unplanned), 0)::BIGINT AS unplanned_min,
       coalesce(sum(duration_min) FILTER ((is_planned OR is_unplanned) IS NOT TRUE), 0)::BIGINT
           AS other_min,
       unplanned_min / nullif(downtime_min, 0) AS unplanned_share
FROM ${categorized_stops}
GROUP BY machine_id
