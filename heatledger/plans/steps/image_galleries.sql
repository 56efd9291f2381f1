SELECT step_id,
       list(file_name ORDER BY file_name) FILTER (image_type = 'VISUAL') AS visual_image_ids,
       list(file_name ORDER BY file_name) FILTER (image_type = 'THERMAL') AS thermal_image_ids
FROM shown_links
GROUP BY step_id
