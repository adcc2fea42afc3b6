-- Output and mean oee for every subset of line, shift, product category and month.
SELECT grouping(production_line, shift_id, product_category, year_month) AS rollup_mask,
       production_line, shift_id, product_category, year_month,
       count(*) AS n_runs,
       count(oee) AS n_scored,
       coalesce(sum(total_count), 0)::BIGINT AS total_count,
       coalesce(sum(good_count), 0)::BIGINT AS good_count,
       avg(oee) AS mean_oee
FROM ${measured_runs} LEFT JOIN products USING (product_id)
GROUP BY CUBE (production_line, shift_id, product_category, year_month)
HAVING n_runs > 0
