-- Listed machines below the plant's mean oee. Means of whole points make equal means compare equal.
WITH means AS (
    SELECT machine_id,
           grouping(machine_id) = 1 AS is_plant,
           sum(round(availability * 10000)) / count(availability) AS a,
           sum(round(performance * 10000)) / count(performance) AS p,
           sum(round(quality * 10000)) / count(quality) AS q,
           sum(points) / count(points) AS o
    FROM ${measured_runs}
    GROUP BY ROLLUP (machine_id)
)
SELECT m.machine_id,
       machine_name,
       m.a / 10000 AS mean_availability,
       m.p / 10000 AS mean_performance,
       m.q / 10000 AS mean_quality,
       m.o / 10000 AS mean_oee,
       plant.o / 10000 AS plant_oee,
       (if(m.a < plant.a, 1, 0) + if(m.p < plant.p, 1, 0) + if(m.q < plant.q, 1, 0))::BIGINT
           AS n_weak_components,
       row_number() OVER (ORDER BY m.o, m.machine_id) AS worst_rank
FROM means m
JOIN machines USING (machine_id)
JOIN means plant ON plant.is_plant AND m.o < plant.o
