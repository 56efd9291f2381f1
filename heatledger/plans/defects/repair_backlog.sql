WITH calendar AS (
    SELECT plant_name,
           unnest(generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT plant_name FROM track_readings WHERE plant_name IS NOT NULL)
), states AS (
    SELECT c.plant_name, c.month_start, arg_max(t.criticality, t.reading_no) AS state
    FROM calendar c
    LEFT JOIN track_readings t ON t.plant_name = c.plant_name AND t.started_at < c.month_start + INTERVAL 1 MONTH
    GROUP BY c.plant_name, c.month_start, t.defect_id, t.equipment_id
)
SELECT plant_name, month_start, count(state) AS known_tracks, count(*) FILTER (state = 'CRITICAL') AS open_critical,
       count(*) FILTER (state = 'EMERGENCY') AS open_emergency
FROM states
GROUP BY plant_name, month_start
