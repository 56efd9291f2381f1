SELECT defect_id, equipment_id, inspection_id, started_at, plant_name, is_panel,
       min(criticality_numeric) AS grade, arg_min(criticality, criticality_numeric) AS criticality,
       row_number() OVER (PARTITION BY defect_id, equipment_id ORDER BY started_at, inspection_id) AS reading_no
FROM all_findings
WHERE started_at IS NOT NULL
GROUP BY defect_id, equipment_id, inspection_id, started_at, plant_name, is_panel
