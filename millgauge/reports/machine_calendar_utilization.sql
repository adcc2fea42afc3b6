-- Scheduled and fully productive shares of calendar time per listed machine and month.
WITH months AS (
    SELECT year_month, count(*) AS calendar_days FROM ${dim_dates} GROUP BY year_month
), grid AS (
    SELECT machine_id, unnest((SELECT list(months) FROM months), recursive := true) FROM machines
)
SELECT machine_id, year_month, calendar_days,
       count(DISTINCT production_date) AS active_days,
       coalesce(sum(planned_time_min), 0) / (1440 * calendar_days) AS utilization,
       coalesce(sum(oee * planned_time_min), 0) / (1440 * calendar_days) AS teep
FROM grid LEFT JOIN ${measured_runs} USING (machine_id, year_month)
GROUP BY machine_id, year_month, calendar_days
