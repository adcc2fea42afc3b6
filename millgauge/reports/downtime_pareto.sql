-- Reason ids ranked by minutes, with the vital few that make up 80%.
WITH totals AS (
    SELECT reason_id, reason_description, reason_category,
           count(*) AS n_stops,
           coalesce(sum(duration_min), 0)::BIGINT AS downtime_min
    FROM downtime_events LEFT JOIN downtime_reasons USING (reason_id)
    GROUP BY ALL
)
SELECT *,
       row_number() OVER by_loss AS pareto_rank,
       downtime_min / nullif(sum(downtime_min) OVER (), 0) AS minutes_share,
       sum(downtime_min) OVER by_loss / nullif(sum(downtime_min) OVER (), 0) AS cumulative_share,
       (sum(downtime_min) OVER by_loss - downtime_min) / nullif(sum(downtime_min) OVER (), 0) < 0.8
           AS is_vital
FROM totals
WINDOW by_loss AS (ORDER BY downtime_min DESC, reason_id NULLS LAST)
