SELECT step_id, load_factor,
       CASE WHEN load_factor > 1 OR load_factor IS NULL THEN 'OVERLOAD'
            WHEN load_factor >= 0.6 THEN 'HIGH'
            WHEN load_factor >= 0.3 THEN 'MEDIUM'
            ELSE 'LOW' END AS load_factor_range,
       rise AS t_observed_excess,
       rise / (load_factor * load_factor) AS t_observed_excess_100,
       above_similar / (load_factor * load_factor) / 4 AS t_observed_excess_50,
       rise / 0.36::DOUBLE AS t_observed_excess_medium_fallback
FROM (SELECT id AS step_id,
             nullif(measured_current, 0) / nullif(nominal_current, 0) AS load_factor,
             t_observed - t_environment AS rise,
             t_observed - t_similar_unit AS above_similar
      FROM inspection_step)
