WITH followed AS (
    SELECT *, lead(started_at) OVER (PARTITION BY defect_id, equipment_id ORDER BY reading_no) AS next_start
    FROM track_readings
), runs AS (
    SELECT *, reading_no - row_number() OVER (PARTITION BY defect_id, equipment_id ORDER BY reading_no) AS run
    FROM followed
    WHERE criticality <> 'DEVELOPING'
)
SELECT defect_id, equipment_id, row_number() OVER (PARTITION BY defect_id, equipment_id ORDER BY run) AS episode_no,
       min(started_at) AS first_seen, max(started_at) AS last_seen, count(*) AS readings,
       arg_min(criticality, grade) AS worst_criticality, last(next_start ORDER BY reading_no) AS cleared_at
FROM runs
GROUP BY defect_id, equipment_id, run
