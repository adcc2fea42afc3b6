-- Every run row with its stop minutes and its measures.
SELECT run_id, production_date, shift_id, machine_id, product_id, operator_id,
       planned_time_min, run_time_min,
       ifnull(d.downtime_min, 0) AS downtime_min,
       ifnull(d.planned_downtime_min, 0) AS planned_downtime_min,
       ifnull(d.unplanned_downtime_min, 0) AS unplanned_downtime_min,
       total_count, good_count, scrap_count, ideal_cycle_time_sec,
       availability, performance, quality, oee
FROM ${measured_runs} r
LEFT JOIN ${downtime_by_run} d USING (run_id)
