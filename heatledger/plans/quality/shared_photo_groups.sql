WITH RECURSIVE pairs AS (
    SELECT DISTINCT s.id AS step_id, s.inspection_id, l.image_id
    FROM inspection_image_link l
    JOIN inspection_step s ON s.id = l.inspection_step_id
    JOIN inspection_image p ON p.id = l.image_id
), neighbours AS (
    SELECT DISTINCT a.step_id, b.step_id AS other
    FROM pairs a JOIN pairs b USING (image_id)
    WHERE a.step_id <> b.step_id
), reached (step_id, origin) AS (
    SELECT step_id, step_id FROM neighbours GROUP BY step_id HAVING step_id < min(other)
    UNION
    SELECT n.other, r.origin FROM reached r JOIN neighbours n USING (step_id)
), members AS (
    SELECT step_id, min(origin) AS group_id FROM reached GROUP BY step_id
), sizes AS (
    SELECT group_id, count(DISTINCT step_id) AS group_steps, count(DISTINCT image_id) AS group_images,
           count(DISTINCT inspection_id) AS group_inspections
    FROM members JOIN pairs USING (step_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
