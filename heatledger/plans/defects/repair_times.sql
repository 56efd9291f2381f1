WITH openings AS (
    SELECT defect_id, equipment_id, reading_no, criticality FROM track_readings
    QUALIFY grade < 3 AND lag(grade, 1, 3) OVER (PARTITION BY defect_id, equipment_id ORDER BY reading_no) = 3
), lengths AS (
    SELECT criticality, (coalesce(cleared_at, last_seen)::DATE - first_seen::DATE)::INTEGER AS days,
           count(cleared_at) AS cleared, count(*) - count(cleared_at) AS last_seen_open,
           (sum(count(*)) OVER (PARTITION BY criticality ORDER BY days DESC))::BIGINT AS at_risk
    FROM severe_episodes
    JOIN (SELECT *, row_number() OVER (PARTITION BY defect_id, equipment_id ORDER BY reading_no) AS episode_no
          FROM openings) USING (defect_id, equipment_id, episode_no)
    GROUP BY 1, 2
)
SELECT criticality, days, at_risk, cleared, last_seen_open,
       product(1 - cleared / at_risk) OVER (PARTITION BY criticality ORDER BY days) AS open_share
FROM lengths
