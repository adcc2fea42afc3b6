-- The stops known before April 2024, plus all of February and March 2024, by month.
SELECT strftime(production_date, '%Y-%m') AS year_month,
       count(*) AS n_stops,
       coalesce(sum(duration_min), 0)::BIGINT AS downtime_min,
       max(exported_at) AS last_exported_at
FROM downtime_events
WHERE exported_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' OR year_month IN ('2024-02', '2024-03')
GROUP BY year_month
