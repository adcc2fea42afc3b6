-- Planned seconds per line and month, split into five losses and productive time.
SELECT production_line,
       year_month,
       60 * sum(planned_time_min)::BIGINT AS planned_sec,
       60 * sum(planned_downtime_min)::BIGINT AS planned_stop_sec,
       60 * sum(unplanned_downtime_min)::BIGINT AS unplanned_stop_sec,
       planned_sec - 60 * sum(run_time_min)::BIGINT - planned_stop_sec - unplanned_stop_sec
           AS other_stop_sec,
       sum(60 * run_time_min - total_count * cycle)::BIGINT AS speed_loss_sec,
       sum((total_count - good_count) * cycle)::BIGINT AS quality_loss_sec,
       sum(good_count * cycle)::BIGINT AS productive_sec
FROM (
    SELECT f.*, production_line, strftime(production_date, '%Y-%m') AS year_month,
           f.ideal_cycle_time_sec AS cycle
    FROM ${fct_production} f JOIN machines USING (machine_id)
)
WHERE cycle > 0 AND year_month IS NOT NULL
    AND planned_time_min + run_time_min + total_count + good_count IS NOT NULL
GROUP BY production_line, year_month
