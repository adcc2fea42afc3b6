-- Each machine's breakdown dates, with the days to its next one.
SELECT machine_id,
       production_date,
       lead(production_date) OVER (PARTITION BY machine_id ORDER BY production_date)
           - production_date AS gap_days
FROM ${categorized_stops}
WHERE is_breakdown AND machine_id IS NOT NULL AND production_date IS NOT NULL
GROUP BY machine_id, production_date
