-- uses: file_trailers
SELECT vendor, file.snapshot_date, file.row_count, earlier.row_count AS previous_rows,
    file.trailer_rows,
    file.trailer_rows IS NOT DISTINCT FROM file.row_count
        AND coalesce(10 * file.row_count BETWEEN 9 * previous_rows AND 11 * previous_rows, true)
        AS is_approved
FROM file_trailers file
ASOF LEFT JOIN (SELECT vendor AS sender, snapshot_date, row_count FROM file_trailers) earlier
    ON vendor = sender AND file.snapshot_date > earlier.snapshot_date
