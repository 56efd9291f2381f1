SELECT report_id, count(*) AS data_rows, count(*) FILTER (arrival > requested_at) AS late_rows,
       count(*) FILTER (arrival > requested_at AND criticality = 'CRITICAL') AS late_critical_rows,
       max(arrival) AS last_arrival, min(row_no) FILTER (arrival > requested_at) AS first_changed_row_no
FROM (SELECT *, greatest(step_synced_at, inspection_synced_at) AS arrival FROM printed_rows)
GROUP BY report_id
HAVING late_rows > 0
