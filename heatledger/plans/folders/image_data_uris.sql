SELECT path, 'image/' || CASE ending WHEN 'jpg' THEN 'jpeg' WHEN 'svg' THEN 'svg+xml' ELSE ending END AS mime_type,
       octet_length(content) AS byte_count, 'data:' || mime_type || ';base64,' || base64(content) AS data_uri
FROM (SELECT *, regexp_extract(lower(path), '\.(png|jpe?g|gif|svg|webp|bmp)$', 1) AS ending FROM report_file)
WHERE ending <> ''
