SELECT l.inspection_step_id AS step_id, l.synced_at, p.image_type, format('{}.jpg', p.id) AS file_name
FROM inspection_image_link l
JOIN inspection_image p ON p.id = l.image_id
WHERE p.image_type IN ('VISUAL', 'THERMAL') AND NOT contains(p.original_file_name, 'CCD')
