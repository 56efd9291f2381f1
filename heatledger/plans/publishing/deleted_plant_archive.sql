WITH retired AS (
    SELECT name FROM plant GROUP BY name HAVING bool_and(is_deleted IS TRUE)
), pieces AS (
    SELECT id FROM equipment WHERE plant_name IN (SELECT name FROM retired)
), checks AS (
    SELECT id FROM inspection WHERE equipment_id IN (SELECT id FROM pieces)
), steps AS (
    SELECT id, defect_id, (inspection_id IN (SELECT id FROM checks)) IS TRUE AS leaves FROM inspection_step
), links AS (
    SELECT *, inspection_step_id IN (SELECT id FROM steps WHERE leaves) AS leaves FROM inspection_image_link
)
SELECT table_name, row_id, count(*) AS row_count
FROM (SELECT 'plant' AS table_name, id AS row_id FROM plant WHERE name IN (SELECT name FROM retired)
      UNION ALL SELECT 'equipment', id FROM pieces
      UNION ALL SELECT 'inspection', id FROM checks
      UNION ALL SELECT 'inspection_step', id FROM steps WHERE leaves
      UNION ALL SELECT 'inspection_image_link', inspection_step_id FROM links WHERE leaves
      UNION ALL SELECT 'inspection_image', id FROM inspection_image
                WHERE id IN (SELECT image_id FROM links GROUP BY 1 HAVING bool_and(leaves))
      UNION ALL SELECT 'equipment_defect', id FROM equipment_defect d
                WHERE equipment_id IN (SELECT id FROM pieces)
                  AND NOT EXISTS (SELECT 1 FROM steps WHERE defect_id = d.id AND NOT leaves))
GROUP BY ALL
