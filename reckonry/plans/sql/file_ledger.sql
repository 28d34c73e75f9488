-- uses: messages
WITH listed AS (
    SELECT *, first_value(path) OVER (PARTITION BY checksum ORDER BY landed_at, path) AS original
    FROM (SELECT DISTINCT ON (path) * FROM landed_files ORDER BY landed_at DESC)
)
SELECT path, file_kind, source_name, checksum, landed_at, count(_file_name) AS loaded_rows,
    nullif(original, path) AS duplicate_of,
    CASE
        WHEN original != path THEN 'DUPLICATE'
        WHEN loaded_rows > 0 THEN 'LOADED'
        ELSE if(landed_at < TIMESTAMP '2025-07-01 17:30:00', 'OVERDUE', 'PENDING')
    END AS status
FROM listed
LEFT JOIN (SELECT _file_name FROM messages UNION ALL SELECT _file_name FROM partner_lines)
    ON _file_name = path
GROUP BY path, file_kind, source_name, checksum, landed_at, original
