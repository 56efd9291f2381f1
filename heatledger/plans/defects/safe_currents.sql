WITH latest AS (
    SELECT * FROM track_readings
    QUALIFY reading_no = max(reading_no) OVER (PARTITION BY defect_id, equipment_id)
), weakest AS (
    SELECT defect_id, inspection_id, step_id, measured_current * sqrt(t_excess / t_observed_excess) AS safe_current,
           CASE WHEN nominal_current > 0 THEN safe_current / nominal_current END AS safe_load
    FROM all_findings
    WHERE measured_current > 0 AND t_observed_excess > 0 AND t_excess > 0
    QUALIFY row_number() OVER (PARTITION BY defect_id, inspection_id ORDER BY safe_current, step_id) = 1
)
SELECT defect_id, equipment_id, plant_name, started_at, criticality, step_id, safe_current, safe_load
FROM latest
LEFT JOIN weakest USING (defect_id, inspection_id)
WHERE criticality <> 'DEVELOPING'
