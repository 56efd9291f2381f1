SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY min(row_no)) AS section_no,
       criticality, is_panel,
       ['Критические', 'Аварийные', 'Развивающиеся'][criticality_numeric] || ' дефекты '
           || if(is_panel = 'MOTOR', 'двигателей', 'распределительных устройств') AS group_label,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS row_count
FROM printed_rows
GROUP BY report_id, criticality, criticality_numeric, is_panel
