WITH pieces AS (
    SELECT e.plant_name, e.total_point_count, [e.facility_name] || string_split(e.equipment_path, ' > ') AS chain,
           (SELECT count(*) FROM all_findings f WHERE f.equipment_id = e.id) AS found,
           (SELECT count(*) FROM all_findings f WHERE f.equipment_id = e.id AND criticality <> 'DEVELOPING') AS severe
    FROM equipment e
    WHERE NOT e.is_container AND e.plant_name || e.facility_name || e.equipment_path IS NOT NULL
)
SELECT plant_name, depth::INTEGER AS depth, coalesce(array_to_string(chain[1:depth], ' > '), '') AS node_path,
       count(*) AS equipment_count, sum(coalesce(total_point_count, 0))::BIGINT AS point_count,
       sum(found)::BIGINT AS findings, sum(severe)::BIGINT AS severe_findings
FROM (SELECT *, unnest(range(len(chain))) AS depth FROM pieces)
GROUP BY 1, 2, 3
