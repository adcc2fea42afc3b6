-- Rows, nulls and distinct values of every column of the models that have rows.
SELECT layer, model_name, column_name, column_position,
       count(*) AS n_rows,
       count(*) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct
FROM ${model_cells}
GROUP BY ALL
