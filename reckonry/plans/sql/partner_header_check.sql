SELECT source_name AS vendor,
    try_cast(regexp_extract(path, 'snapshot_date=(\d{4}-\d\d-\d\d)(/|$)', 1) AS DATE)
        AS snapshot_date,
    count(*) AS files,
    count(*) FILTER (NOT coalesce(header_line = expected_header, false)) AS mismatched_files,
    min(header_line) FILTER (header_line IS DISTINCT FROM expected_header) AS found_header,
    mismatched_files > 0 AS is_held
FROM (
    SELECT DISTINCT ON (path) *
    FROM landed_files
    WHERE file_kind = 'PARTNER'
    ORDER BY landed_at DESC
)
LEFT JOIN partner_roster ON partner_roster.vendor = source_name
WHERE snapshot_date IS NOT NULL
GROUP BY source_name, snapshot_date
