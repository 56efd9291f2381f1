WITH RECURSIVE ties AS (
    SELECT d.id AS defect_id, d.equipment_id, s.defect_type_id,
           regexp_replace(lower(s.unit_name), '[\pZ\x09-\x0D\x{85}]', '', 'g') AS unit
    FROM inspection_step s
    JOIN inspection i ON i.id = s.inspection_id
    JOIN equipment_defect d ON d.id = s.defect_id AND d.equipment_id = i.equipment_id
    WHERE s.defect_type_id IS NOT NULL AND unit <> ''
), neighbours AS (
    SELECT DISTINCT a.defect_id, b.defect_id AS other_id
    FROM ties a JOIN ties b USING (equipment_id, defect_type_id, unit)
), reachable AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.defect_id, n.other_id FROM reachable r JOIN neighbours n ON n.defect_id = r.other_id
), members AS (
    SELECT defect_id, min(other_id) AS merged_defect_id, count(*) AS group_records
    FROM reachable GROUP BY 1 HAVING count(*) > 1
)
SELECT defect_id, equipment_id, merged_defect_id, group_records, group_units, group_steps
FROM members
JOIN (SELECT merged_defect_id, equipment_id, count(DISTINCT (defect_type_id, unit)) AS group_units,
             count(*) AS group_steps
      FROM members JOIN ties USING (defect_id) GROUP BY ALL) USING (merged_defect_id)
