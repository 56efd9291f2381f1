SELECT id AS step_id, first(id) OVER alike AS kept_step_id, inspection_id, count(*) OVER alike AS copies,
       (epoch_us(synced_at) - epoch_us(first(synced_at) OVER alike)) // 1000000 AS delay_seconds
FROM inspection_step
WHERE inspection_id IS NOT NULL
WINDOW alike AS (PARTITION BY inspection_id, defect_id, defect_type_id, sticker_type_id, unit_name,
                              is_sticker_present, is_test_ready, is_attention_required, t_sticker, t_environment,
                              t_similar_unit, t_observed, measured_current, nominal_current
                 ORDER BY synced_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY step_id <> kept_step_id
