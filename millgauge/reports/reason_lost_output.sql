-- The good pieces that each reason's minutes would have made at the pace of the stop's machine.
WITH paces AS (
    SELECT machine_id, sum(good_count) / sum(run_time_min) AS pace
    FROM production_runs
    WHERE run_time_min > 0 AND good_count >= 0
    GROUP BY machine_id
), losses AS (
    SELECT reason_id,
           reason_description,
           sum(duration_min)::BIGINT AS downtime_min,
           coalesce(sum(duration_min) FILTER (pace IS NULL), 0)::BIGINT AS unvalued_min,
           coalesce(sum(duration_min * pace), 0) AS lost_pieces
    FROM downtime_events
    LEFT JOIN paces USING (machine_id)
    LEFT JOIN downtime_reasons USING (reason_id)
    WHERE duration_min > 0
    GROUP BY ALL
)
SELECT *, lost_pieces / nullif(sum(lost_pieces) OVER (), 0) AS lost_share
FROM losses
