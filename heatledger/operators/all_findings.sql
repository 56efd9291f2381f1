SELECT *
FROM graded_steps
JOIN visits USING (inspection_id)
WHERE defect_id IN (SELECT id FROM equipment_defect)
