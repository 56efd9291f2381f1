SELECT step_id, plant_name, is_panel,
       (row_number() OVER ranked)::INTEGER AS rank_no,
       criticality, t_over_max_excess, full_equipment_name, unit_name, started_at
FROM all_findings
WHERE criticality <> 'DEVELOPING'
WINDOW ranked AS (PARTITION BY plant_name, is_panel
                  ORDER BY criticality_numeric, round(t_over_max_excess, 6) DESC, step_id)
QUALIFY rank_no <= 10
