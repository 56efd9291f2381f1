SELECT report_id,
       count(*) FILTER (started_at <= period_end) AS summary_inspections,
       count(*) FILTER (started_at <= period_end + 1) AS protocol_inspections,
       count(*) FILTER (started_at > period_end AND started_at < period_end + 1) AS missed_last_day,
       count(*) FILTER (started_at = period_end + 1) AS after_period
FROM requested_reports r
LEFT JOIN visits v ON v.plant_name = r.plant_name AND v.started_at >= r.period_start
GROUP BY report_id
