SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY min(row_no)) AS list_no,
       arg_min(equipment_type_name, row_no) AS equipment_type_name, min(row_no) AS first_row_no
FROM printed_rows p
GROUP BY report_id, lower(p.equipment_type_name)
