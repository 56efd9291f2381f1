SELECT step_id, plant_name, equipment_id, started_at, criticality, t_over_max_excess
FROM all_findings
WHERE criticality <> 'DEVELOPING' AND step_id NOT IN (SELECT step_id FROM printed_rows)
