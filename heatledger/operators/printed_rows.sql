SELECT r.* EXCLUDE (plant_name), f.*,
       row_number() OVER (PARTITION BY report_id ORDER BY criticality_numeric, is_panel, full_equipment_name,
                                                          defect_type_name, unit_name, step_id) AS row_no
FROM requested_reports r
JOIN printable_findings f
  ON f.plant_name = r.plant_name AND f.started_at >= r.period_start AND f.started_at <= r.period_end + 1
WHERE r.include_developing OR f.criticality <> 'DEVELOPING'
