-- Exact percentiles of the positive durations per reason id.
SELECT reason_id,
       count(*) AS n_stops,
       quantile_cont(duration_min, 0.5) AS p50_min,
       quantile_cont(duration_min, 0.9) AS p90_min,
       quantile_cont(duration_min, 0.99) AS p99_min,
       max(duration_min) AS max_min
FROM downtime_events
WHERE duration_min > 0
GROUP BY reason_id
