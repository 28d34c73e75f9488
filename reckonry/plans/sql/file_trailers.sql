-- uses: file_lines
WITH files AS (
    SELECT vendor, snapshot_date, file_loaded_at, count(*) AS row_count,
        coalesce(sum(amount_paise), 0)::BIGINT AS total_paise
    FROM file_lines
    GROUP BY vendor, snapshot_date, file_loaded_at
)
SELECT files.vendor, files.snapshot_date, row_count, total_paise,
    sum(trailer_rows)::BIGINT AS trailer_rows, sum(trailer_paise)::BIGINT AS trailer_paise
FROM files
LEFT JOIN (SELECT DISTINCT * FROM partner_controls) control
    ON control.vendor = files.vendor AND control.snapshot_date = files.snapshot_date::VARCHAR
    AND control._file_loaded_at = files.file_loaded_at
GROUP BY files.vendor, files.snapshot_date, row_count, total_paise
