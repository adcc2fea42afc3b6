-- The four plain dimensions as they return from CSV, where empty text becomes null.
SELECT table_name,
       nullif(id, '') AS member_id,
       nullif(name, '') AS member_name,
       nullif(grouping_text, '') AS member_group,
       cycle AS ideal_cycle_time_sec,
       start_hour,
       end_hour
FROM (
    SELECT 'dim_machines', *, NULL, NULL FROM machines
    UNION ALL SELECT 'dim_products', *, NULL, NULL, NULL FROM products
    UNION ALL SELECT 'dim_downtime_reasons', *, NULL, NULL, NULL FROM downtime_reasons
    UNION ALL
    SELECT 'dim_shifts', shift_id, shift_name, NULL, NULL, start_hour, end_hour FROM shifts
) members (table_name, id, name, grouping_text, cycle, start_hour, end_hour)
