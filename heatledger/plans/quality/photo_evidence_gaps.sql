SELECT step_id, plant_name, inspector_id, criticality,
       if(visual_image_ids IS NOT NULL, 'THERMAL', if(thermal_image_ids IS NOT NULL, 'VISUAL', 'BOTH')) AS lacks,
       (SELECT count(*) FROM inspection_image_link WHERE inspection_step_id = f.step_id)
           - coalesce(len(visual_image_ids), len(thermal_image_ids), 0) AS hidden_links
FROM printable_findings f
WHERE criticality <> 'DEVELOPING' AND (visual_image_ids IS NULL OR thermal_image_ids IS NULL)
