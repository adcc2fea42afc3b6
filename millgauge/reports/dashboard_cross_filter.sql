-- The dashboard's panels under four selections, in which runs and stops narrow each other.
WITH runs AS (
    FROM ${measured_runs}
), unplanned AS (
    SELECT run_id, reason_id, duration_min FROM ${categorized_stops} WHERE is_unplanned
), stops AS (
    SELECT run_id, reason_id, duration_min FROM downtime_events
), picked_runs AS (
    SELECT 'weekend' AS selection, * FROM runs WHERE isodow(production_date) >= 6
    UNION ALL
    SELECT 'march_mondays', * FROM runs
    WHERE month(production_date) = 3 AND isodow(production_date) = 1
    UNION ALL
    SELECT 'unplanned', * FROM runs WHERE run_id IN (SELECT run_id FROM unplanned)
    UNION ALL
    SELECT 'combined', * FROM runs
    WHERE year(production_date) = 2024
      AND shift_id IN (SELECT shift_id FROM shifts WHERE shift_name = 'Alvorada')
      AND product_id IN (SELECT product_id FROM products WHERE product_category = 'Tubos')
      AND run_id IN (SELECT run_id FROM stops WHERE reason_id IN ('D201', 'D202'))
), picked_stops AS (
    SELECT 'unplanned' AS selection, reason_id, duration_min FROM unplanned
    UNION ALL
    SELECT selection, reason_id, duration_min
    FROM stops JOIN (SELECT DISTINCT selection, run_id FROM picked_runs) USING (run_id)
    WHERE selection IN ('weekend', 'march_mondays')
       OR selection = 'combined' AND reason_id IN ('D201', 'D202')
), names (selection) AS (
    VALUES ('weekend'), ('march_mondays'), ('unplanned'), ('combined')
)
SELECT selection, 'kpi' AS panel,
       unnest(['availability', 'performance', 'quality', 'oee']) AS item,
       unnest([avg(availability), avg(performance), avg(quality), avg(oee)]) AS figure
FROM names LEFT JOIN picked_runs USING (selection) GROUP BY selection
UNION ALL SELECT selection, 'machine', machine_id, avg(oee) FROM picked_runs GROUP BY ALL
UNION ALL SELECT selection, 'month_oee', year_month, avg(oee) FROM picked_runs GROUP BY ALL
UNION ALL
SELECT selection, 'month_volume', year_month, sum(total_count) FROM picked_runs GROUP BY ALL
UNION ALL SELECT selection, 'pareto', reason_id, sum(duration_min) FROM picked_stops GROUP BY ALL
