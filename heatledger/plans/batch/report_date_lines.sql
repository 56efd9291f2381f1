SELECT report_id, 'ПРОТОКОЛ №' || protocol_number || ' ' || plant_name || ' от ' || period_end AS title,
       count(inspection_date) AS day_count,
       coalesce(string_agg(inspection_date::TEXT, ', ' ORDER BY inspection_date),
                period_start || ' — ' || period_end) AS dates_text
FROM requested_reports
LEFT JOIN report_days USING (report_id)
GROUP BY report_id, protocol_number, plant_name, period_start, period_end
