-- Run and stop figures for the five saved selections.
WITH runs AS (
    FROM ${measured_runs} LEFT JOIN shifts USING (shift_id) LEFT JOIN products USING (product_id)
), chosen AS (
    SELECT 'all' AS selection, * FROM runs
    UNION ALL SELECT 'machine', * FROM runs WHERE machine_id = 'MC000000'
    UNION ALL SELECT 'category', * FROM runs WHERE product_category = 'Tubos'
    UNION ALL SELECT 'shift_period', * FROM runs
    WHERE shift_id IN ('SB', 'SC') AND production_date BETWEEN '2024-01-01' AND '2024-03-31'
    UNION ALL SELECT 'combined', * FROM runs
    WHERE production_line = 'Setor Comum' AND shift_name = 'Vigília' AND product_id = 'PR0000000'
        AND year(production_date) = 2023
), stops AS (
    SELECT 'all' AS selection, duration_min FROM downtime_events
    UNION ALL
    SELECT selection, duration_min
    FROM downtime_events
    JOIN (SELECT DISTINCT selection, run_id FROM chosen WHERE selection <> 'all') USING (run_id)
)
SELECT name AS selection,
       count(chosen.selection) AS n_runs,
       coalesce(sum(total_count), 0)::BIGINT AS total_count,
       avg(oee) AS mean_oee,
       (SELECT count(*) FROM stops WHERE selection = name) AS n_stops,
       (SELECT coalesce(sum(duration_min), 0)::BIGINT FROM stops WHERE selection = name)
           AS downtime_min
FROM unnest(['all', 'machine', 'shift_period', 'category', 'combined']) names (name)
LEFT JOIN chosen ON chosen.selection = name
GROUP BY name
