SELECT step_id, plant_name, criticality,
       (row_number() OVER (stratum ORDER BY unhex(sha256(step_id::TEXT))))::INTEGER AS draw_no,
       count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 5) AS weight
FROM all_findings
WINDOW stratum AS (PARTITION BY plant_name, criticality)
QUALIFY draw_no <= 5
