SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY min(row_no)) AS signature_no,
       arg_min(full_name, row_no) AS full_name
FROM printed_rows p
WHERE p.full_name <> ''
GROUP BY report_id, lower(p.full_name)
UNION ALL
SELECT report_id, 1, NULL
FROM requested_reports
ANTI JOIN printed_rows USING (report_id)
