-- uses: all_lines=stage_partner_lines
WITH files AS (
    SELECT vendor, snapshot_date, file_loaded_at, file_name, checksum, count(*) AS row_count
    FROM all_lines
    LEFT JOIN (SELECT DISTINCT ON (path) * FROM landed_files ORDER BY landed_at DESC)
        ON path = file_name
    GROUP BY ALL
), usable AS (
    FROM files SEMI JOIN partner_controls control
        ON control.vendor = files.vendor AND control.snapshot_date = files.snapshot_date::VARCHAR
        AND control._file_loaded_at = files.file_loaded_at
)
SELECT vendor, snapshot_date, file_loaded_at, sum(row_count)::BIGINT AS row_count,
    bool_and(EXISTS (
        FROM usable WHERE usable.vendor = files.vendor AND usable.checksum = files.checksum
            AND usable.snapshot_date = files.snapshot_date
            AND usable.file_loaded_at < files.file_loaded_at
    )) AS is_skipped
FROM files
GROUP BY vendor, snapshot_date, file_loaded_at
