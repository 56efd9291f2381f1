SELECT a.is_panel, a.criticality AS from_criticality, b.criticality AS to_criticality, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.is_panel, a.criticality) AS share,
       avg(epoch_us(b.started_at) - epoch_us(a.started_at)) / 86400e6 AS mean_days
FROM track_readings a
JOIN track_readings b
  ON b.defect_id = a.defect_id AND b.equipment_id = a.equipment_id AND b.reading_no = a.reading_no + 1
GROUP BY 1, 2, 3
