WITH counted AS (
    SELECT report_id,
           (SELECT count(*) FROM printed_rows p WHERE p.report_id = r.report_id) AS data_rows,
           (SELECT count(*) FROM printed_rows p WHERE p.report_id = r.report_id AND is_sticker_present) AS with_sticker,
           count(s.row_no) AS summary_rows,
           sum(coalesce(total_point_count, 0))::BIGINT AS points,
           sum(coalesce(total_sticker_count, 0))::BIGINT AS stickers
    FROM requested_reports r
    LEFT JOIN batch_summaries s USING (report_id)
    GROUP BY report_id
)
SELECT report_id, data_rows, summary_rows,
       if(data_rows = 0, 'no_data', if(summary_rows > 0, 'summary', 'data_rows')) AS basis,
       CASE basis WHEN 'summary' THEN points WHEN 'data_rows' THEN data_rows END AS point_count,
       CASE basis WHEN 'summary' THEN stickers WHEN 'data_rows' THEN with_sticker END AS sticker_count
FROM counted
