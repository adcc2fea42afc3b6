-- How often each stop reason follows each other within a run.
WITH stops AS (
    SELECT DISTINCT ON (run_id, event_id) run_id, event_id, reason_id
    FROM downtime_events
    WHERE event_id IS NOT NULL AND run_id IS NOT NULL AND reason_id IS NOT NULL
    ORDER BY exported_at DESC, reason_id DESC
), steps AS (
    SELECT reason_id AS from_reason_id,
           lead(reason_id) OVER (PARTITION BY run_id ORDER BY event_id) AS to_reason_id
    FROM stops
    QUALIFY to_reason_id IS NOT NULL
)
SELECT *,
       count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_reason_id) AS follow_share,
       follow_share * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY to_reason_id) AS lift
FROM steps
GROUP BY from_reason_id, to_reason_id
