WITH latest AS (
    SELECT * FROM inspection WHERE started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY started_at DESC, id DESC) = 1
)
SELECT e.id AS equipment_id, e.plant_name, l.id AS last_inspection_id, l.started_at AS last_started_at,
       (DATE '2027-01-01' - l.started_at::DATE)::INTEGER AS days_since,
       l.id IS NULL OR days_since > 365 AS is_overdue,
       arg_min(f.criticality, f.criticality_numeric) AS worst_criticality,
       count(*) FILTER (f.criticality <> 'DEVELOPING') AS severe_findings
FROM equipment e
LEFT JOIN latest l ON l.equipment_id = e.id
LEFT JOIN all_findings f ON f.inspection_id = l.id
WHERE NOT e.is_container
GROUP BY e.id, e.plant_name, l.id, l.started_at
