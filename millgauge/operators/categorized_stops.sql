-- Every stop row with its category and whether it is a breakdown.
SELECT e.*,
       r.reason_category = 'Planejada' AS is_planned,
       r.reason_category = 'Não planejada' AS is_unplanned,
       is_unplanned AND e.duration_min >= 30 AS is_breakdown
FROM downtime_events e
LEFT JOIN downtime_reasons r USING (reason_id)
