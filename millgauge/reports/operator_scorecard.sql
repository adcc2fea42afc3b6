-- Each operator's runs against other operators' runs of the same machine and product.
WITH runs AS (
    FROM ${measured_runs} WHERE oee IS NOT NULL
), compared AS (
    SELECT operator_id,
           oee,
           (SELECT avg(points) / 10000 FROM runs
            WHERE machine_id = r.machine_id AND product_id = r.product_id
                AND operator_id <> r.operator_id) AS peer
    FROM runs r
)
SELECT operator_id,
       (SELECT min(operator_name) FROM operators WHERE operator_id = c.operator_id)
           AS operator_name,
       count(*) AS n_runs,
       avg(oee) AS mean_oee,
       avg(peer) AS peer_oee,
       avg(oee) / nullif(avg(peer), 0) AS oee_index
FROM compared c
WHERE peer IS NOT NULL
GROUP BY operator_id
