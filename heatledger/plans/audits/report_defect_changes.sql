SELECT p.report_id, p.step_id, p.defect_id, p.criticality, t.started_at AS previous_started_at,
       t.criticality AS previous_criticality,
       coalesce(['worse', 'same', 'better'][sign(p.criticality_numeric - t.grade) + 2], 'new') AS trend
FROM printed_rows p
LEFT JOIN track_readings t
  ON t.defect_id = p.defect_id AND t.equipment_id = p.equipment_id AND t.started_at < p.period_start
QUALIFY row_number() OVER (PARTITION BY p.report_id, p.step_id ORDER BY t.reading_no DESC) = 1
