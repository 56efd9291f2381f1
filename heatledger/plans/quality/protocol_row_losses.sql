SELECT e.plant_name,
       CASE WHEN i.id IS NULL THEN 'no_inspection'
            WHEN e.id IS NULL THEN 'no_equipment'
            WHEN (s.defect_id IN (SELECT id FROM equipment_defect)) IS NOT TRUE THEN 'no_defect'
            WHEN (s.defect_type_id IN (SELECT id FROM defect_type)) IS NOT TRUE THEN 'no_defect_type'
            WHEN i.started_at IS NULL THEN 'no_start'
            WHEN (e.plant_name IN (SELECT name FROM plant_list)) IS NOT TRUE THEN 'plant_not_listed'
            WHEN (s.sticker_type_id IN (SELECT id FROM sticker_type)) IS NOT TRUE THEN 'pdf_only'
            ELSE 'both_editions' END AS outcome,
       count(*) AS step_count
FROM inspection_step s
LEFT JOIN inspection i ON i.id = s.inspection_id
LEFT JOIN equipment e ON e.id = i.equipment_id
GROUP BY 1, 2
