SELECT id AS step_id, inspection_id,
       list_sort(list_distinct([
           CASE WHEN t_observed NOT BETWEEN -60 AND 500 OR t_environment NOT BETWEEN -60 AND 500
                  OR t_similar_unit NOT BETWEEN -60 AND 500 THEN 'impossible_temperature' END,
           CASE WHEN try_cast(regexp_extract(t_sticker, '[0-9]+') AS DOUBLE) > 500 THEN 'impossible_sticker' END,
           CASE WHEN measured_current < 0 OR nominal_current < 0 THEN 'negative_current' END,
           CASE WHEN is_test_ready AND t_observed IS NULL THEN 'missing_reading' END])) AS reasons
FROM inspection_step
WHERE len(reasons) > 0
