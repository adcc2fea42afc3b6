-- Each machine's mean oee on a day and over the 7 and 28 calendar days up to it.
SELECT DISTINCT
       machine_id,
       production_date,
       avg(points) OVER (PARTITION BY machine_id, production_date) / 10000 AS day_oee,
       avg(points) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) / 10000 AS oee_7d,
       avg(points) OVER (days RANGE INTERVAL 27 DAYS PRECEDING) / 10000 AS oee_28d,
       count(*) OVER (days RANGE INTERVAL 27 DAYS PRECEDING) AS n_runs_28d
FROM ${machine_history}
WINDOW days AS (PARTITION BY machine_id ORDER BY production_date)
