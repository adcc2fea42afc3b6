-- Monthly figures over all run rows, and over the latest version of each run.
WITH published AS (
    SELECT year_month,
           count(*) AS n_rows,
           coalesce(sum(good_count), 0)::BIGINT AS good_of_rows,
           avg(oee) AS oee_of_rows
    FROM ${measured_runs}
    GROUP BY year_month
), production_runs AS (
    FROM ${runs_upsert} UNION ALL FROM production_runs WHERE run_id IS NULL
)
SELECT year_month,
       n_rows,
       count(r.year_month) AS n_runs,
       good_of_rows,
       coalesce(sum(good_count), 0)::BIGINT AS good_of_runs,
       oee_of_rows,
       avg(oee) AS oee_of_runs
FROM published LEFT JOIN ${measured_runs} r USING (year_month)
WHERE year_month IS NOT NULL
GROUP BY year_month, n_rows, good_of_rows, oee_of_rows
