WITH fitted AS (
    SELECT s.defect_id, i.equipment_id, count(*) AS points, min(i.started_at)::DATE AS first_day,
           max(i.started_at)::DATE AS last_day, avg(m.t_observed_excess_100) AS mean,
           regr_slope(m.t_observed_excess_100, i.started_at::DATE - DATE '2024-01-01') * 365.25 AS slope
    FROM inspection_step s
    JOIN step_load_measures m ON m.step_id = s.id
    JOIN inspection i ON i.id = s.inspection_id
    WHERE s.defect_id IS NOT NULL AND i.equipment_id IS NOT NULL AND i.started_at IS NOT NULL
      AND m.load_factor >= 0.3 AND m.t_observed_excess_100 IS NOT NULL
    GROUP BY 1, 2
    HAVING count(DISTINCT i.started_at::DATE) >= 3
)
SELECT * EXCLUDE (mean, slope), if(abs(mean) < 1e-9, 0, mean) AS mean_excess,
       if(abs(slope) < 1e-9, 0, slope) AS slope_per_year
FROM fitted
