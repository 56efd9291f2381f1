WITH spelled AS (
    SELECT report_id, step_id, nullif(t_sticker, '') AS t_sticker,
           printf('%.2f', nullif(t_environment, 0)) AS t_environment,
           printf('%.2f', nullif(t_similar_unit, 0)) AS t_similar_unit,
           printf('%.2f', nullif(t_observed, 0)) AS t_observed,
           nullif(t_max, 0)::TEXT AS t_max,
           nullif(t_excess, 0)::TEXT AS t_excess,
           nullif(measured_current, 0)::TEXT AS measured_current,
           nullif(nominal_current, 0)::TEXT AS nominal_current,
           printf('%.4f', nullif(load_factor, 0)) AS load_factor,
           load_factor_range,
           printf('%.2f', nullif(t_observed_excess, 0)) AS t_observed_excess,
           printf('%.2f', nullif(t_observed_excess_50, 0)) AS t_observed_excess_50,
           printf('%.2f', nullif(t_observed_excess_100, 0)) AS t_observed_excess_100,
           criticality, criticality_numeric::TEXT AS criticality_sort, is_panel,
           printf('%.2f', nullif(t_over_max_excess, 0)) AS t_over_max_excess
    FROM printed_rows
    WHERE debug
)
SELECT report_id, step_id, coalesce(COLUMNS(* EXCLUDE (report_id, step_id)), 'N/A')
FROM spelled
