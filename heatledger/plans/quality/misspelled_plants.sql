WITH spellings AS (
    SELECT name, trim(regexp_replace(lower(name), '[ \x{A0}\t\r\n]+', ' ', 'g')) AS spelling, is_listed
    FROM (SELECT name, true AS is_listed FROM plant_list UNION SELECT plant_name, false FROM equipment)
)
SELECT typed.name AS plant_name, min(listed.name) AS intended_name,
       (SELECT count(*) FROM equipment e WHERE e.plant_name = typed.name) AS equipment_count,
       (SELECT count(*) FROM all_findings f
        WHERE f.plant_name = typed.name AND criticality_numeric < 3) AS severe_findings
FROM spellings typed
JOIN spellings listed ON listed.spelling = typed.spelling AND listed.is_listed AND NOT typed.is_listed
GROUP BY typed.name
HAVING NOT bool_or(listed.name = typed.name)
