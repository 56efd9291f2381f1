SELECT i.inspector_id, date_trunc('month', i.started_at)::DATE AS month_start, p.full_name,
       count(DISTINCT i.id) AS inspections, count(DISTINCT i.started_at::DATE) AS work_days,
       count(DISTINCT e.plant_name) AS plant_count, count(s.id) AS step_count,
       count(*) FILTER (f.criticality <> 'DEVELOPING') AS severe_findings
FROM inspection i
LEFT JOIN inspector p ON p.id = i.inspector_id
LEFT JOIN equipment e ON e.id = i.equipment_id
LEFT JOIN inspection_step s ON s.inspection_id = i.id
LEFT JOIN all_findings f ON f.step_id = s.id
WHERE i.started_at IS NOT NULL
GROUP BY 1, 2, 3
