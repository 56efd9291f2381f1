SELECT report_id, data_rows,
       (SELECT count(*) FROM batch_protocols p
        WHERE p.report_id = t.report_id AND criticality = 'CRITICAL') AS critical_rows,
       summary_rows, day_count AS date_rows
FROM report_totals t
JOIN report_date_lines USING (report_id)
