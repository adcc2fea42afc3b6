-- Mean measures per shift id, on weekdays and at weekends.
SELECT shift_id,
       isodow(production_date) >= 6 AS is_weekend,
       shift_name,
       count(*) AS n_runs,
       avg(availability) AS mean_availability,
       avg(performance) AS mean_performance,
       avg(quality) AS mean_quality,
       avg(oee) AS mean_oee
FROM ${measured_runs} LEFT JOIN shifts USING (shift_id)
GROUP BY ALL
