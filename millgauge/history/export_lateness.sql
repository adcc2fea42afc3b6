-- How many days after its production date each id first arrived.
WITH lags (source_table, lag_days) AS (
    SELECT 'production_runs',
           make_timestamp(epoch_us(min(exported_at)))::DATE - min(production_date)
    FROM production_runs WHERE run_id IS NOT NULL GROUP BY run_id
    UNION ALL
    SELECT 'downtime_events',
           make_timestamp(epoch_us(min(exported_at)))::DATE - min(production_date)
    FROM downtime_events WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT *,
       count(*) AS n_records,
       sum(count(*)) OVER (PARTITION BY source_table ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY source_table) AS arrived_share
FROM lags
WHERE lag_days IS NOT NULL
GROUP BY source_table, lag_days
