-- Machine-months whose figures at their close differ from the final ones.
WITH moments AS (
    SELECT *, strftime(production_date, '%Y-%m') AS year_month FROM ${run_moments}
), judged AS (
    SELECT *,
           exported_at = (
               SELECT max(exported_at) FROM moments
               WHERE run_id = m.run_id
                   AND epoch_us(exported_at) < epoch_us(last_day(m.production_date) + 3)
           ) AS is_closed,
           exported_at = max(exported_at) OVER (PARTITION BY run_id) AS is_final
    FROM moments m
)
SELECT machine_id,
       year_month,
       count(*) FILTER (is_closed) AS closed_runs,
       coalesce(sum(good_count) FILTER (is_closed), 0)::BIGINT AS closed_good,
       count(*) FILTER (is_final) AS final_runs,
       coalesce(sum(good_count) FILTER (is_final), 0)::BIGINT AS final_good
FROM judged
WHERE machine_id IS NOT NULL AND year_month IS NOT NULL
GROUP BY machine_id, year_month
HAVING closed_runs <> final_runs OR closed_good <> final_good
