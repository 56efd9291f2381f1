WITH evidence AS (
    SELECT defect_id, inspection_id, max(coalesce(load_factor, 1)) FILTER (thermal_margin IS NOT NULL) AS best_load
    FROM all_findings
    GROUP BY ALL
)
SELECT defect_id, equipment_id, inspection_id, plant_name, started_at,
       CASE WHEN best_load IS NULL THEN 'not_measured' WHEN best_load < 0.3 THEN 'low_load' END AS doubt,
       lag(criticality) OVER track AS previous_criticality, lead(grade) OVER track < 3 AS came_back
FROM track_readings
JOIN evidence USING (defect_id, inspection_id)
WINDOW track AS (PARTITION BY defect_id, equipment_id ORDER BY reading_no)
QUALIFY grade = 3 AND previous_criticality <> 'DEVELOPING' AND doubt IS NOT NULL
