-- Three selections of runs, each in total and by line, shift, product category and month.
WITH runs AS (
    FROM ${measured_runs} LEFT JOIN products USING (product_id)
), picked AS (
    SELECT 'all' AS selection, 1 AS one, * FROM runs
    UNION ALL
    SELECT 'late_quarter', 1, * FROM runs
    WHERE shift_id IN ('SB', 'SC') AND year_month BETWEEN '2024-01' AND '2024-03'
    UNION ALL
    SELECT 'pooled_categories', 1, * FROM runs
    WHERE production_line = 'Setor Comum' AND product_category IN ('Tubos', 'Vedações')
), members AS (
    SELECT selection, one, total_count, good_count, oee,
           unnest(['total', 'production_line', 'shift_id', 'product_category', 'year_month'])
               AS dimension,
           unnest([NULL, production_line, shift_id, product_category, year_month]) AS member
    FROM picked
    UNION ALL BY NAME
    SELECT unnest(['all', 'late_quarter', 'pooled_categories']) AS selection, 'total' AS dimension
)
SELECT selection, dimension, member, count(one) AS n_runs,
       coalesce(sum(total_count), 0)::BIGINT AS total_count,
       coalesce(sum(good_count), 0)::BIGINT AS good_count,
       avg(oee) AS mean_oee
FROM members GROUP BY ALL
