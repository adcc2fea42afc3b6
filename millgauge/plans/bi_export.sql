-- What an export must hold of each mart that has rows.
SELECT model_name AS table_name,
       string_agg(column_name, ',' ORDER BY column_position) AS header_line,
       max(n_rows) AS n_rows,
       sum(n_empty)::BIGINT AS n_empty_cells,
       coalesce(sum(n_chars), 0)::BIGINT AS n_text_chars
FROM (
    SELECT model_name, column_name, column_position,
           count(*) AS n_rows,
           count(*) - count(nullif(value, '')) AS n_empty,
           sum(length(value)) FILTER (is_text) AS n_chars
    FROM ${model_cells}
    WHERE layer = 'marts'
    GROUP BY ALL
)
GROUP BY model_name
