-- Volume and mean oee for every month of the calendar.
SELECT d.year_month,
       count(r.production_date) AS n_runs,
       coalesce(sum(total_count), 0)::BIGINT AS total_count,
       coalesce(sum(good_count), 0)::BIGINT AS good_count,
       avg(oee) AS mean_oee
FROM ${dim_dates} d
LEFT JOIN ${measured_runs} r ON r.production_date = d.date_day
GROUP BY d.year_month
