-- Every run row with its machine's columns and its four measures.
WITH components AS (
    SELECT r.*,
           strftime(r.production_date, '%Y-%m') AS year_month,
           m.machine_id IS NOT NULL AS is_listed,
           m.production_line,
           m.ideal_cycle_time_sec,
           round(r.run_time_min::DOUBLE / nullif(r.planned_time_min, 0) * 10000) / 10000
               AS availability,
           CASE WHEN total_count IS NOT NULL AND run_time_min <> 0 AND m.ideal_cycle_time_sec <> 0
                THEN least(1, round(r.total_count
                                    / (r.run_time_min::DOUBLE * 60 / m.ideal_cycle_time_sec)
                                    * 10000) / 10000)
                ELSE 1 END AS performance,
           round(r.good_count::DOUBLE / nullif(r.total_count, 0) * 10000) / 10000 AS quality
    FROM production_runs r
    LEFT JOIN machines m ON m.machine_id = r.machine_id
)
SELECT *,
       round(availability * performance * quality * 10000) / 10000 AS oee,
       round(availability * performance * quality * 10000)::BIGINT AS points
FROM components
