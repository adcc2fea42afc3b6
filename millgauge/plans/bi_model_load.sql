-- The columns of the dashboard's model, and how well those of the same name link up.
WITH loaded AS (
    SELECT model_name AS table_name,
           if(column_name = 'date_day', 'production_date', column_name) AS column_name,
           nullif(value, '') AS value,
           count(*) AS n
    FROM ${model_cells}
    WHERE layer = 'marts' AND model_name || '.' || column_name NOT IN (
        'dim_operators.shift_id', 'dim_operators.shift_name', 'fct_production.ideal_cycle_time_sec',
        'fct_downtime.machine_id', 'fct_downtime.production_date')
    GROUP BY ALL
)
SELECT l.table_name,
       l.column_name,
       sum(l.n)::BIGINT AS n_rows,
       count(l.value) AS n_distinct,
       link.table_name AS linked_table,
       sum(if(hit.n IS NULL, l.n, 0)) FILTER (link.table_name IS NOT NULL)::BIGINT AS n_unlinked
FROM loaded l
LEFT JOIN (SELECT DISTINCT table_name, column_name FROM loaded) link
    ON link.column_name = l.column_name AND link.table_name <> l.table_name
LEFT JOIN loaded hit
    ON hit.table_name = link.table_name AND hit.column_name = l.column_name AND hit.value = l.value
GROUP BY l.table_name, l.column_name, link.table_name
