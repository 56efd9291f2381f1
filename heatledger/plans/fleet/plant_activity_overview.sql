SELECT p.name AS plant_name, format('{:,}', count(v.inspection_id)) AS inspections_text,
       format('{:,}', coalesce(sum(total_point_count) FILTER (NOT is_container), 0)::BIGINT) AS points_text,
       strftime(min(started_at), '%Y-%m-%d') AS first_day_text,
       strftime(max(started_at), '%Y-%m-%d %H:%M:%S') AS last_start_text
FROM (SELECT DISTINCT name FROM plant_list WHERE name IS NOT NULL) p
LEFT JOIN visits v ON v.plant_name = p.name
GROUP BY p.name
