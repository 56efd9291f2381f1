SELECT plant_name, protocol_number, report_id, requested_at, period_start, period_end, include_developing,
       count(*) OVER same_protocol AS issues, min(requested_at) OVER same_protocol AS first_requested_at
FROM requested_reports
WINDOW same_protocol AS (PARTITION BY plant_name, protocol_number)
QUALIFY row_number() OVER (same_protocol ORDER BY requested_at DESC, report_id DESC) = 1
