-- The first and last production date, and how many of the days between had a run.
SELECT min(production_date) AS first_date,
       max(production_date) AS last_date,
       coalesce(last_date - first_date + 1, 0) AS n_days,
       count(DISTINCT production_date) AS n_working_days
FROM production_runs
