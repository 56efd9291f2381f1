SELECT step_id, criticality, t_over_max_excess,
       CASE WHEN (t_max <> 0 AND (t_observed <> 0 OR t_sticker <> '')) IS NOT TRUE THEN NULL
            WHEN t_over_max_excess = 0 THEN 'Температура в пределах нормы'
            WHEN criticality = 'CRITICAL' THEN 'критический, незамедлительный вывод в ремонт'
            WHEN criticality = 'EMERGENCY' THEN 'аварийный, требуется вывод в ремонт' END AS conclusion,
       criticality <> 'DEVELOPING' AND (conclusion IS NULL OR t_over_max_excess = 0) AS contradicts_grade
FROM graded_steps
