WITH printed AS (
    SELECT count(*) AS data_rows, count(*) FILTER (is_sticker_present) AS with_sticker FROM thermal_protocol
), summed AS (
    SELECT count(*) AS summary_rows, coalesce(sum(total_point_count), 0) AS points,
           coalesce(sum(total_sticker_count), 0) AS stickers
    FROM inspection_summary
), days AS (
    SELECT count(*) AS date_rows, string_agg(inspection_date::TEXT, ', ' ORDER BY row_no) AS listed
    FROM inspection_dates
), first_types AS (
    SELECT equipment_type_name, row_no FROM thermal_protocol
    QUALIFY row_no = min(row_no) OVER (PARTITION BY lower(equipment_type_name))
), first_names AS (
    SELECT full_name, row_no FROM thermal_protocol WHERE full_name <> ''
    QUALIFY row_no = min(row_no) OVER (PARTITION BY lower(full_name))
)
SELECT 'ПРОТОКОЛ №7/26 Ольмарская ТЭЦ от 2026-09-30' AS title, data_rows, summary_rows, date_rows,
       if(data_rows = 0, NULL, if(summary_rows > 0, points, data_rows))::BIGINT AS point_count,
       if(data_rows = 0, NULL, if(summary_rows > 0, stickers, with_sticker))::BIGINT AS sticker_count,
       coalesce(listed, '2024-04-01 — 2026-09-30') AS dates_text,
       (SELECT coalesce(list(equipment_type_name ORDER BY row_no), []) FROM first_types) AS equipment_types,
       if(data_rows = 0, 'Персонал, который провел осмотр',
          (SELECT coalesce(string_agg(full_name, ', ' ORDER BY row_no), '') FROM first_names)) AS inspectors_text
FROM printed POSITIONAL JOIN summed POSITIONAL JOIN days
WHERE 'Ольмарская ТЭЦ' IN (SELECT name FROM plant_list)
