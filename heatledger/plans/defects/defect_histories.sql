SELECT d.id AS defect_id, count(step_id) AS findings, count(DISTINCT inspection_id) AS inspections,
       min(started_at) AS first_seen,
       first(criticality ORDER BY started_at, criticality_numeric) AS first_criticality,
       max(started_at) AS last_seen,
       first(criticality ORDER BY started_at DESC, criticality_numeric) AS last_criticality,
       arg_min(criticality, criticality_numeric) AS worst_criticality, max(t_over_max_excess) AS max_excess
FROM equipment_defect d
LEFT JOIN all_findings f ON f.defect_id = d.id AND f.started_at IS NOT NULL
GROUP BY d.id
