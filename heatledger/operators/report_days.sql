SELECT DISTINCT r.report_id, v.started_at::DATE AS inspection_date
FROM requested_reports r
JOIN visits v ON v.plant_name = r.plant_name AND v.started_at >= r.period_start AND v.started_at <= r.period_end
