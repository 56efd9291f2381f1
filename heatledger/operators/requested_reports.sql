SELECT DISTINCT c.* EXCLUDE (accepted, problems), r.requested_at,
       coalesce(r.thermal_device_certificate_valid_until, '') = '' AS uses_default_expiry
FROM report_request_check c
JOIN report_request r ON r.report_id = c.report_id
WHERE c.accepted
