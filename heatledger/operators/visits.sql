SELECT i.id AS inspection_id, i.inspector_id, i.started_at, i.synced_at AS inspection_synced_at,
       e.* EXCLUDE (id, name), l.*
FROM inspection i
JOIN equipment e ON e.id = i.equipment_id
JOIN equipment_labels l ON l.equipment_id = e.id
