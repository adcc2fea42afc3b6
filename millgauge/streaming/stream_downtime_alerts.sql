-- Days starting every six hours in which a machine reported 240 unplanned minutes or more.
WITH windowed AS (
    SELECT machine_id,
           duration_min,
           (floor(epoch(exported_at) / 21600) - unnest([0, 1, 2, 3])) * 21600 AS start_sec
    FROM ${categorized_stops}
    WHERE is_unplanned AND duration_min > 0 AND machine_id IS NOT NULL
)
SELECT machine_id,
       to_timestamp(start_sec) AS window_start,
       to_timestamp(start_sec + 86400) AS window_end,
       count(*) AS n_stops,
       sum(duration_min)::BIGINT AS unplanned_min
FROM windowed
GROUP BY machine_id, start_sec
HAVING unplanned_min >= 240
