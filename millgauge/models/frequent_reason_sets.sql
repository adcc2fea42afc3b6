-- Sets of listed reasons that share at least five runs and one run in 200.
WITH RECURSIVE items AS (
    SELECT run_id, reason_id, count(*) OVER (PARTITION BY reason_id) AS n_own,
           count(DISTINCT run_id) OVER () AS n_all
    FROM downtime_events SEMI JOIN downtime_reasons USING (reason_id)
    WHERE run_id IS NOT NULL
    GROUP BY run_id, reason_id
), held (run_id, members, n_runs, n_by_chance) AS (
    SELECT run_id, [reason_id], n_own, n_own::DOUBLE FROM items
    UNION ALL
    SELECT run_id, list_append(members, reason_id),
           count(*) OVER (PARTITION BY members, reason_id) AS n_longer,
           n_by_chance * (n_own / n_all)
    FROM held JOIN items USING (run_id)
    WHERE reason_id > members[-1]
    QUALIFY n_longer >= 5 AND n_longer * 200 >= n_all
)
SELECT DISTINCT array_to_string(members, ',') AS reason_ids,
                len(members) AS set_size,
                n_runs,
                n_runs / n_by_chance AS lift
FROM held
WHERE set_size > 1
