-- Every cell of every staging view and mart, as text, with its column's place and type.
WITH model_rows (model_name, cells) AS (
    SELECT 'stg_machines', to_json(t) FROM machines t
    UNION ALL SELECT 'stg_products', to_json(t) FROM products t
    UNION ALL SELECT 'stg_operators', to_json(t) FROM operators t
    UNION ALL SELECT 'stg_shifts', to_json(t) FROM shifts t
    UNION ALL SELECT 'stg_downtime_reasons', to_json(t) FROM downtime_reasons t
    UNION ALL SELECT 'stg_production_runs', to_json(t) FROM ${stg_production_runs} t
    UNION ALL SELECT 'stg_downtime_events', to_json(t) FROM ${stg_downtime_events} t
    UNION ALL SELECT 'dim_machines', to_json(t) FROM machines t
    UNION ALL SELECT 'dim_products', to_json(t) FROM products t
    UNION ALL SELECT 'dim_shifts', to_json(t) FROM shifts t
    UNION ALL SELECT 'dim_downtime_reasons', to_json(t) FROM downtime_reasons t
    UNION ALL SELECT 'dim_operators', to_json(t) FROM ${dim_operators} t
    UNION ALL SELECT 'dim_dates', to_json(t) FROM ${dim_dates} t
    UNION ALL SELECT 'fct_production', to_json(t) FROM ${fct_production} t
    UNION ALL SELECT 'fct_downtime', to_json(t) FROM ${fct_downtime} t
), named AS (
    SELECT *,
           unnest(json_keys(cells)) AS column_name,
           generate_subscripts(json_keys(cells), 1) AS column_position
    FROM model_rows
)
SELECT if(model_name LIKE 'stg%', 'staging', 'marts') AS layer,
       model_name,
       column_name,
       column_position,
       if(json_extract(cells, column_name)::VARCHAR = '-0.0', '0.0',
          json_extract_string(cells, column_name)) AS value,
       json_type(cells, column_name) = 'VARCHAR'
           AND column_name NOT IN ('production_date', 'date_day') AS is_text
FROM named
