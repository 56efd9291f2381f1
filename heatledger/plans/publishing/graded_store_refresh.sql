SELECT step_id, plant_name, date_trunc('month', started_at)::DATE AS inspection_month, criticality,
       count(l.file_name) AS image_count,
       CASE WHEN max(greatest(step_synced_at, inspection_synced_at)) >= '2026-01-01' THEN 'inserted'
            WHEN max(l.synced_at) >= '2026-01-01' THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM all_findings
LEFT JOIN shown_links l USING (step_id)
GROUP BY 1, 2, 3, 4
