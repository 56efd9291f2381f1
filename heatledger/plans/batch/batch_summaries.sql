SELECT report_id, row_number() OVER folders AS row_no, facility_name, full_folder_name,
       sum(total_point_count)::BIGINT AS total_point_count, sum(total_sticker_count)::BIGINT AS total_sticker_count,
       facility_name IS DISTINCT FROM lag(facility_name, 1, '') OVER folders AS starts_facility
FROM requested_reports r
JOIN visits v ON v.plant_name = r.plant_name AND v.started_at >= r.period_start AND v.started_at <= r.period_end
WHERE NOT v.is_container
GROUP BY report_id, facility_name, full_folder_name
WINDOW folders AS (PARTITION BY report_id ORDER BY facility_name, full_folder_name)
