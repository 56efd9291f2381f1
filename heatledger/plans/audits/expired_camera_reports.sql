SELECT report_id, valid_until, uses_default_expiry AS uses_default, count(*) AS inspections,
       count(*) FILTER (started_at::DATE > valid_until) AS uncovered,
       min(started_at::DATE) FILTER (started_at::DATE > valid_until) AS first_uncovered_day
FROM (SELECT *, thermal_device_certificate_valid_until AS valid_until FROM requested_reports) r
JOIN visits v ON v.plant_name = r.plant_name AND v.started_at >= r.period_start AND v.started_at <= r.period_end + 1
GROUP BY 1, 2, 3
HAVING uncovered > 0
