SELECT f.*, g.visual_image_ids, g.thermal_image_ids, p.full_name, k.name AS sticker_name,
       k.id IS NOT NULL AS has_sticker_type
FROM all_findings f
LEFT JOIN image_galleries g USING (step_id)
LEFT JOIN inspector p ON p.id = f.inspector_id
LEFT JOIN sticker_type k ON k.id = f.sticker_type_id
