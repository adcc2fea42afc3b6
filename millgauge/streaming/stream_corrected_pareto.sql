-- Weekly totals per reason over the latest version of each stop.
WITH latest AS (
    SELECT DISTINCT ON (event_id) *, date_trunc('week', production_date)::DATE AS week_start
    FROM downtime_events
    WHERE event_id IS NOT NULL
    ORDER BY exported_at DESC, production_date DESC NULLS LAST, reason_id DESC NULLS LAST,
             duration_min DESC NULLS LAST
)
SELECT week_start,
       reason_id,
       count(*) AS n_stops,
       coalesce(sum(duration_min), 0)::BIGINT AS downtime_min,
       row_number() OVER (PARTITION BY week_start ORDER BY downtime_min DESC, reason_id)
           AS week_rank
FROM latest
WHERE week_start IS NOT NULL AND reason_id IS NOT NULL
GROUP BY week_start, reason_id
