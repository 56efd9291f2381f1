SELECT s.t_sticker, try_cast(regexp_extract(s.t_sticker, '[0-9]+') AS DOUBLE) AS t_sticker_min,
       count(*) AS step_count,
       count(*) FILTER (g.t_max <= g.t_sticker_min) AS at_limit,
       count(*) FILTER (g.t_max <= g.t_sticker_min AND g.criticality_load_numeric = 3) AS sticker_only_emergencies
FROM inspection_step s
LEFT JOIN graded_steps g ON g.step_id = s.id
WHERE s.t_sticker IS NOT NULL
GROUP BY s.t_sticker
