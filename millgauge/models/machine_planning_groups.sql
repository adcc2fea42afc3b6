-- Listed machines, grouped by chains of shared listed products.
WITH RECURSIVE made AS (
    SELECT DISTINCT machine_id, product_id
    FROM production_runs SEMI JOIN machines USING (machine_id) SEMI JOIN products USING (product_id)
), links AS (
    SELECT DISTINCT one.machine_id AS reached_id, other.machine_id AS next_id
    FROM made one JOIN made other USING (product_id)
), reach (machine_id, reached_id) AS (
    SELECT machine_id, machine_id FROM machines
    UNION
    SELECT machine_id, next_id FROM reach JOIN links USING (reached_id)
), members AS (
    SELECT machine_id, min(reached_id) AS group_id, count(*) AS n_machines FROM reach GROUP BY ALL
)
SELECT *,
       (SELECT count(DISTINCT product_id) FROM made JOIN members USING (machine_id)
        WHERE group_id = m.group_id) AS n_products
FROM members m
