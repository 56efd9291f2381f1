SELECT step_id, t_sticker_min, criticality_load_numeric, criticality_sticker_numeric, t_thermal_excess,
       t_sticker_excess, t_over_max_excess, criticality_numeric, criticality
FROM graded_steps
