WITH entries AS (
    SELECT report_id, row_no, unnest(files) AS file_name, generate_subscripts(files, 1) AS place, visuals
    FROM (SELECT report_id, row_no, list_concat(visual_image_ids, thermal_image_ids) AS files,
                 coalesce(len(visual_image_ids), 0) AS visuals
          FROM printed_rows)
)
SELECT report_id, file_name, if(bool_or(place <= visuals), 'VISUAL', 'THERMAL') AS image_type,
       row_number() OVER (PARTITION BY report_id ORDER BY min([row_no, place])) AS fetch_no,
       min(row_no) AS first_row_no, count(*) AS uses
FROM entries
GROUP BY report_id, file_name
