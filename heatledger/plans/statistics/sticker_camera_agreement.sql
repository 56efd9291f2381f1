WITH alarms AS (
    SELECT sticker_type_id, criticality_sticker_numeric = 2 AS sticker, criticality_load_numeric < 3 AS camera
    FROM graded_steps
    WHERE is_sticker_present AND is_test_ready AND t_sticker IS NOT NULL AND t_observed IS NOT NULL
)
SELECT k.id AS sticker_type_id, k.name AS sticker_name,
       count(*) FILTER (sticker AND camera) AS both_alarm,
       count(*) FILTER (sticker AND NOT camera) AS sticker_only,
       count(*) FILTER (camera AND NOT sticker) AS camera_only,
       count(*) FILTER (NOT sticker AND NOT camera) AS neither_alarm,
       (both_alarm + neither_alarm) / nullif(count(sticker), 0) AS agreement,
       both_alarm / nullif(both_alarm + camera_only, 0) AS sticker_recall
FROM sticker_type k
LEFT JOIN alarms a ON a.sticker_type_id = k.id
GROUP BY k.id, k.name
