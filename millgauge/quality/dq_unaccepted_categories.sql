-- Categories outside the accepted list, with their reasons, stops and minutes.
SELECT reason_category,
       count(DISTINCT r.reason_id) AS n_reasons,
       count(e.reason_id) AS n_stops,
       coalesce(sum(duration_min), 0)::BIGINT AS downtime_min
FROM downtime_reasons r
LEFT JOIN downtime_events e ON e.reason_id = r.reason_id
WHERE reason_category NOT IN ('Planejada', 'Não planejada')
GROUP BY reason_category
