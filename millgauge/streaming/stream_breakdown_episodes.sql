-- Each machine's breakdowns, grouped wherever their reports are at most 12 hours apart.
WITH paused AS (
    SELECT machine_id, exported_at, duration_min,
           epoch_us(exported_at)
               - lag(epoch_us(exported_at)) OVER (PARTITION BY machine_id ORDER BY exported_at)
               > 12 * 3600000000 AS opens_episode
    FROM ${categorized_stops}
    WHERE is_breakdown AND machine_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (opens_episode) OVER (PARTITION BY machine_id ORDER BY exported_at)
               AS episode
    FROM paused
)
SELECT machine_id,
       min(exported_at) AS first_reported_at,
       max(exported_at) AS last_reported_at,
       count(*) AS n_breakdowns,
       sum(duration_min)::BIGINT AS downtime_min
FROM numbered
GROUP BY machine_id, episode
