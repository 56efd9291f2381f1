WITH checked (reference_name, row_count, filled_rows, dangling) AS (
    SELECT 'inspection.equipment_id', count(*), count(equipment_id),
           list(equipment_id::TEXT) FILTER (equipment_id NOT IN (SELECT id FROM equipment))
    FROM inspection
    UNION ALL
    SELECT 'inspection.inspector_id', count(*), count(inspector_id),
           list(inspector_id::TEXT) FILTER (inspector_id NOT IN (SELECT id FROM inspector))
    FROM inspection
    UNION ALL
    SELECT 'inspection_step.inspection_id', count(*), count(inspection_id),
           list(inspection_id::TEXT) FILTER (inspection_id NOT IN (SELECT id FROM inspection))
    FROM inspection_step
    UNION ALL
    SELECT 'inspection_step.defect_id', count(*), count(defect_id),
           list(defect_id::TEXT) FILTER (defect_id NOT IN (SELECT id FROM equipment_defect))
    FROM inspection_step
    UNION ALL
    SELECT 'inspection_step.defect_type_id', count(*), count(defect_type_id),
           list(defect_type_id::TEXT) FILTER (defect_type_id NOT IN (SELECT id FROM defect_type))
    FROM inspection_step
    UNION ALL
    SELECT 'inspection_step.sticker_type_id', count(*), count(sticker_type_id),
           list(sticker_type_id::TEXT) FILTER (sticker_type_id NOT IN (SELECT id FROM sticker_type))
    FROM inspection_step
    UNION ALL
    SELECT 'inspection_image_link.inspection_step_id', count(*), count(inspection_step_id),
           list(inspection_step_id::TEXT) FILTER (inspection_step_id NOT IN (SELECT id FROM inspection_step))
    FROM inspection_image_link
    UNION ALL
    SELECT 'inspection_image_link.image_id', count(*), count(image_id),
           list(image_id::TEXT) FILTER (image_id NOT IN (SELECT id FROM inspection_image))
    FROM inspection_image_link
    UNION ALL
    SELECT 'equipment.plant_name', count(*), count(plant_name),
           list(plant_name::TEXT) FILTER (plant_name NOT IN (SELECT name FROM plant WHERE name IS NOT NULL))
    FROM equipment
)
SELECT reference_name, row_count, row_count - filled_rows AS null_rows,
       coalesce(list_count(dangling), 0) AS dangling_rows,
       coalesce(list_unique(dangling), 0)::BIGINT AS dangling_values
FROM checked
