WITH gaps AS (
    SELECT *, started_at::DATE AS day,
           day - lag(day) OVER (PARTITION BY plant_name ORDER BY started_at, inspection_id) AS gap
    FROM visits
    WHERE started_at IS NOT NULL AND plant_name IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 3) OVER (PARTITION BY plant_name ORDER BY day) AS campaign_no
    FROM gaps
)
SELECT plant_name, campaign_no, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
       count(*) AS inspections, count(DISTINCT equipment_id) AS equipment_count,
       count(DISTINCT inspector_id) AS inspector_count
FROM numbered
GROUP BY plant_name, campaign_no
