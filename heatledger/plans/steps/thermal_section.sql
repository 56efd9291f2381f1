WITH seen AS (
    SELECT step_id,
           printf('%.1f', nullif(t_observed, 0)) AS observed_text,
           printf('%.1f', nullif(t_environment, 0)) AS environment_text,
           printf('%.1f', nullif(t_similar_unit, 0)) AS similar_text,
           nullif(nominal_current, 0) AS nominal_shown,
           nullif(measured_current, 0) AS measured_shown,
           printf('%.2f', measured_shown / nominal_shown) AS load_text,
           printf('%.1f', nullif(t_observed, 0) - nullif(t_environment, 0)) AS delta_text,
           printf('%.1f', nullif(CASE load_factor_range
                                 WHEN 'MEDIUM' THEN t_observed_excess_50
                                 WHEN 'HIGH' THEN t_observed_excess_100 END, 0)) AS adjusted_text,
           if(delta_text IS NOT NULL OR (load_factor_range = 'HIGH' AND adjusted_text IS NOT NULL),
              nullif(t_excess, 0), NULL) AS limit_shown
    FROM graded_steps
    WHERE is_test_ready
)
SELECT step_id, seen.* EXCLUDE (step_id)
FROM graded_steps
LEFT JOIN seen USING (step_id)
