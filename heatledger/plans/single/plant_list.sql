SELECT row_number() OVER (ORDER BY name) AS row_no, name
FROM plant
WHERE is_deleted IS FALSE
