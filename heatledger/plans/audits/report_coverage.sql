WITH pieces AS (
    SELECT r.report_id, e.facility_name, e.id, coalesce(e.total_point_count, 0) AS points, count(i.id) AS checks
    FROM requested_reports r
    JOIN equipment e ON e.plant_name = r.plant_name AND NOT e.is_container
    LEFT JOIN inspection i
      ON i.equipment_id = e.id AND i.started_at >= r.period_start AND i.started_at <= r.period_end + 1
    GROUP BY 1, 2, 3, 4
)
SELECT report_id, facility_name, count(*) AS equipment_count, count(*) FILTER (checks >= 1) AS inspected_count,
       count(*) FILTER (checks >= 2) AS rechecked_count, sum(points)::BIGINT AS point_count,
       sum(if(checks >= 1, points, 0))::BIGINT AS inspected_points, inspected_count / equipment_count AS coverage
FROM pieces
GROUP BY report_id, facility_name
