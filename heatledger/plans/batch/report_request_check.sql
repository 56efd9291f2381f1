WITH given AS (
    SELECT DISTINCT report_id, nullif(plant_name, '') AS plant, nullif(period_start, '') AS first_day,
           nullif(period_end, '') AS last_day, nullif(protocol_number, '') AS protocol_number,
           lower(coalesce(nullif(include_developing, ''), 'false')) AS developing,
           lower(coalesce(nullif(debug, ''), 'false')) AS debugging,
           coalesce(nullif(thermal_device_certificate_valid_until, ''), '2026-12-03') AS valid_until,
           '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AS day_shape
    FROM report_request
), typed AS (
    SELECT *, if(plant IN (SELECT name FROM plant_list), plant, NULL) AS plant_name,
           if(first_day ~ day_shape AND first_day >= '0001', try_cast(first_day AS DATE), NULL) AS period_start,
           if(last_day ~ day_shape AND last_day >= '0001', try_cast(last_day AS DATE), NULL) AS period_end,
           if(developing IN ('true', 'false'), developing = 'true', NULL) AS include_developing,
           if(debugging IN ('true', 'false'), debugging = 'true', NULL) AS debug,
           if(valid_until ~ day_shape AND valid_until >= '0001', try_cast(valid_until AS DATE), NULL) AS expiry
    FROM given
), judged AS (
    SELECT *, list_sort(list_distinct([
               CASE WHEN plant_name IS NULL THEN 'plant_name:' || if(plant IS NULL, 'missing', 'not_allowed') END,
               CASE WHEN period_start IS NULL THEN 'period_start:' || if(first_day IS NULL, 'missing', 'bad_type') END,
               CASE WHEN period_end IS NULL THEN 'period_end:' || if(last_day IS NULL, 'missing', 'bad_type') END,
               CASE WHEN protocol_number IS NULL THEN 'protocol_number:missing' END,
               CASE WHEN include_developing IS NULL THEN 'include_developing:bad_type' END,
               CASE WHEN debug IS NULL THEN 'debug:bad_type' END,
               CASE WHEN expiry IS NULL THEN 'thermal_device_certificate_valid_until:bad_type' END])) AS problems
    FROM typed
)
SELECT report_id, len(problems) = 0 AS accepted, problems, plant_name, period_start, period_end, protocol_number,
       include_developing, debug, expiry AS thermal_device_certificate_valid_until
FROM judged
