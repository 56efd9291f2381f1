SELECT p.* REPLACE (row_number() OVER (ORDER BY p.criticality_numeric, p.full_equipment_name,
                                                p.defect_type_name, p.unit_name, p.step_id) AS row_no),
       f.defect_type_short_name, f.is_attention_required
FROM thermal_protocol p
JOIN printable_findings f ON f.step_id = p.step_id
WHERE f.has_sticker_type AND p.criticality <> 'DEVELOPING'
