SELECT defect_type_id, grading_rule, criticality, count(*) AS step_count,
       count(*) FILTER (criticality_sticker_numeric < criticality_load_numeric) AS raised_by_sticker,
       count(*) - count(thermal_margin) AS missing_value,
       count(*) FILTER (t_over_max_excess = 0) AS without_excess
FROM graded_steps
GROUP BY 1, 2, 3
