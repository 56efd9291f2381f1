WITH shifted AS (
    SELECT *, t_sticker_min - (t_max + limit_shift) AS new_sticker_margin,
           CASE grading_rule WHEN 'MEDIUM_FALLBACK' THEN t_observed_excess_medium_fallback
                             WHEN 'HIGH' THEN t_observed_excess_100
                             ELSE t_observed_excess END - (t_excess + limit_shift) AS new_margin
    FROM (SELECT *, unnest([-10, -5, 5, 10]) AS limit_shift FROM graded_steps)
), regraded AS (
    SELECT *, CASE WHEN grading_rule IN ('LOW', 'MEDIUM_SIMILAR') THEN criticality_load_numeric
                   WHEN grading_rule = 'MEDIUM_FALLBACK' THEN if(new_margin > 0, 1, 3)
                   ELSE if(new_margin > 30, 1, if(new_margin >= 0, 2, 3)) END AS by_camera
    FROM shifted
)
SELECT limit_shift, defect_type_id, criticality AS old_criticality,
       ['CRITICAL', 'EMERGENCY', 'DEVELOPING'][least(by_camera, if(new_sticker_margin >= 0, 2, 3))] AS new_criticality,
       count(*) AS step_count
FROM regraded
GROUP BY 1, 2, 3, 4
