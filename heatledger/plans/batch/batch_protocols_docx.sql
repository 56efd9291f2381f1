WITH marked AS (
    SELECT report_id, step_id, row_number() OVER edition AS row_no, criticality, is_panel, full_equipment_name,
           defect_type_short_name, sticker_name, is_attention_required,
           lag(criticality || is_panel, 1, '') OVER edition <> criticality || is_panel AS starts_group
    FROM printed_rows
    WHERE has_sticker_type
    WINDOW edition AS (PARTITION BY report_id
                       ORDER BY criticality_numeric, full_equipment_name, defect_type_name, unit_name, step_id)
)
SELECT *, count(*) FILTER (starts_group) OVER (PARTITION BY report_id ORDER BY row_no) AS group_no
FROM marked
