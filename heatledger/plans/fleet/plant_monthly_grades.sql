WITH months AS (
    SELECT plant_name, date_trunc('month', started_at)::DATE AS month_start,
           count(*) FILTER (criticality = 'CRITICAL') AS critical,
           count(*) FILTER (criticality = 'EMERGENCY') AS emergency,
           count(*) FILTER (criticality = 'DEVELOPING') AS developing,
           (critical + emergency) / count(*) AS severe_share,
           count(DISTINCT equipment_id) FILTER (criticality <> 'DEVELOPING') AS severe_equipment,
           max(t_over_max_excess) AS max_excess
    FROM all_findings
    WHERE started_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, (sum(critical + emergency) OVER (PARTITION BY plant_name ORDER BY month_start
                                           RANGE INTERVAL 11 MONTHS PRECEDING))::BIGINT AS severe_last_12_months
FROM months
