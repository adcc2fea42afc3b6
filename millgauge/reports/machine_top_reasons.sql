-- Each machine's three costliest reasons.
SELECT machine_id,
       row_number() OVER (PARTITION BY machine_id ORDER BY minutes DESC, reason_id) AS reason_rank,
       reason_id,
       minutes::BIGINT AS downtime_min,
       minutes / sum(minutes) OVER (PARTITION BY machine_id) AS machine_share,
       sum(minutes) OVER (PARTITION BY reason_id) / sum(minutes) OVER () AS plant_share
FROM (
    SELECT machine_id, reason_id, sum(duration_min) AS minutes
    FROM downtime_events
    WHERE machine_id IS NOT NULL AND reason_id IS NOT NULL AND duration_min > 0
    GROUP BY ALL
)
QUALIFY reason_rank <= 3
