-- The days on which a machine's summed shortfall against its baseline passes 5000 points.
WITH RECURSIVE days AS (
    SELECT machine_id,
           production_date,
           floor(sum(points) / count(*))::BIGINT AS day_points,
           row_number() OVER (PARTITION BY machine_id ORDER BY production_date) AS day_no
    FROM ${machine_history}
    GROUP BY machine_id, production_date
), chart (machine_id, day_no, baseline_points, drift_points) AS (
    SELECT machine_id, 20::BIGINT, floor(sum(day_points) / 20)::BIGINT, 0::BIGINT
    FROM days WHERE day_no <= 20 GROUP BY machine_id
    UNION ALL
    SELECT c.machine_id, d.day_no, baseline_points,
           greatest(0, if(drift_points > 5000, 0, drift_points)
                           + baseline_points - day_points - 300)
    FROM chart c JOIN days d ON d.machine_id = c.machine_id AND d.day_no = c.day_no + 1
)
SELECT machine_id, production_date AS alarm_date, baseline_points, day_points, drift_points
FROM chart JOIN days USING (machine_id, day_no)
WHERE drift_points > 5000
