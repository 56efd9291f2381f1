SELECT report_id, step_id, row_no, criticality, is_panel, full_equipment_name, equipment_type_name,
       defect_type_name, unit_name, is_sticker_present, sticker_name, full_name, t_over_max_excess,
       visual_image_ids, thermal_image_ids
FROM printed_rows
