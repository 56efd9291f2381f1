WITH ruled AS (
    SELECT s.* EXCLUDE (id, synced_at), s.synced_at AS step_synced_at, m.*,
           t.name AS defect_type_name, t.short_name AS defect_type_short_name, t.t_max, t.t_excess,
           try_cast(regexp_extract(s.t_sticker, '[0-9]+') AS DOUBLE) AS t_sticker_min,
           CASE WHEN m.load_factor IS NULL THEN 'UNKNOWN_LOAD'
                WHEN m.load_factor_range <> 'MEDIUM' THEN m.load_factor_range
                WHEN s.t_similar_unit IS NULL THEN 'MEDIUM_FALLBACK'
                ELSE 'MEDIUM_SIMILAR' END AS grading_rule
    FROM inspection_step s
    JOIN step_load_measures m ON m.step_id = s.id
    JOIN defect_type t ON t.id = s.defect_type_id
), margins AS (
    SELECT *, t_sticker_min - t_max AS sticker_margin,
           CASE grading_rule
               WHEN 'LOW' THEN t_observed_excess - 10
               WHEN 'MEDIUM_SIMILAR' THEN t_observed_excess_50 - 30
               WHEN 'MEDIUM_FALLBACK' THEN t_observed_excess_medium_fallback - t_excess
               WHEN 'HIGH' THEN t_observed_excess_100 - t_excess
               ELSE t_observed_excess - t_excess END AS thermal_margin
    FROM ruled
), judged AS (
    SELECT *, if(sticker_margin >= 0, 2, 3) AS criticality_sticker_numeric,
           CASE WHEN grading_rule IN ('LOW', 'MEDIUM_FALLBACK') THEN if(thermal_margin > 0, 1, 3)
                WHEN grading_rule <> 'MEDIUM_SIMILAR' AND thermal_margin > 30 THEN 1
                ELSE if(thermal_margin >= 0, 2, 3) END AS criticality_load_numeric,
           if(sticker_margin > 0, sticker_margin, 0) AS t_sticker_excess,
           if(thermal_margin > 0, thermal_margin, 0) AS t_thermal_excess
    FROM margins
)
SELECT *, greatest(t_thermal_excess, t_sticker_excess) AS t_over_max_excess,
       least(criticality_load_numeric, criticality_sticker_numeric) AS criticality_numeric,
       ['CRITICAL', 'EMERGENCY', 'DEVELOPING'][criticality_numeric] AS criticality
FROM judged
