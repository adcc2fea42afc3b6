-- Each line's three worst runs per month, with their costliest stop reason.
WITH worst AS (
    SELECT production_line,
           year_month,
           row_number() OVER (PARTITION BY production_line, year_month ORDER BY min(oee), run_id)
               AS worst_rank,
           run_id,
           min(oee) AS oee
    FROM ${machine_history}
    WHERE run_id IS NOT NULL AND production_line IS NOT NULL
    GROUP BY production_line, year_month, run_id
    QUALIFY worst_rank <= 3
)
SELECT *,
       (SELECT coalesce(sum(duration_min), 0)::BIGINT FROM downtime_events
        WHERE run_id = worst.run_id) AS downtime_min,
       (SELECT reason_id FROM downtime_events
        WHERE run_id = worst.run_id AND reason_id IS NOT NULL
        GROUP BY reason_id ORDER BY coalesce(sum(duration_min), 0) DESC, reason_id LIMIT 1)
           AS top_reason_id
FROM worst
