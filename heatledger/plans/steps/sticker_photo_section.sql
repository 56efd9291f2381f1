SELECT s.step_id,
       if(is_sticker_present, k.name, NULL) AS sticker_shown,
       if(is_sticker_present, t_sticker || ' °С', NULL) AS reading_text,
       if(is_sticker_present, t_max, NULL) AS limit_shown,
       if(is_sticker_present, NULL, 'ТИН отсутствует') AS sticker_note,
       coalesce(len(visual_image_ids), 0) + coalesce(len(thermal_image_ids), 0) AS image_count,
       if(image_count = 0, 'Изображения отсутствуют', NULL) AS image_note
FROM graded_steps s
LEFT JOIN sticker_type k ON k.id = s.sticker_type_id
LEFT JOIN image_galleries g USING (step_id)
