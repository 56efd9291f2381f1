WITH in_both AS (
    SELECT a.report_id, b.report_id AS other_report_id, count(*) AS steps
    FROM printed_rows a
    JOIN printed_rows b ON b.step_id = a.step_id AND b.report_id > a.report_id
    GROUP BY 1, 2
)
SELECT a.report_id, b.report_id AS other_report_id, a.plant_name,
       (least(a.period_end, b.period_end) - greatest(a.period_start, b.period_start) + 1)::INTEGER AS overlap_days,
       a.protocol_number = b.protocol_number AS same_number, coalesce(s.steps, 0) AS shared_steps
FROM requested_reports a
JOIN requested_reports b ON b.plant_name = a.plant_name AND b.report_id > a.report_id
LEFT JOIN in_both s ON s.report_id = a.report_id AND s.other_report_id = b.report_id
WHERE overlap_days > 0
