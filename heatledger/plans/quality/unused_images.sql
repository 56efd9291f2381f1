SELECT p.id AS image_id,
       CASE WHEN count(l.image_id) = 0 THEN 'no_link'
            WHEN count(s.id) = 0 THEN 'no_step'
            WHEN original_file_name IS NULL THEN 'no_name'
            WHEN contains(original_file_name, 'CCD') THEN 'side_picture'
            WHEN coalesce(image_type, '') NOT IN ('VISUAL', 'THERMAL') THEN 'other_type' END AS reason,
       format('{}.jpg', p.id) AS file_name, count(l.image_id) AS link_count
FROM inspection_image p
LEFT JOIN inspection_image_link l ON l.image_id = p.id
LEFT JOIN inspection_step s ON s.id = l.inspection_step_id
GROUP BY p.id, original_file_name, image_type
HAVING reason IS NOT NULL
