-- uses: file_trailers partner_rejected_lines
SELECT vendor, snapshot_date, row_count - count(reason) AS loaded_rows,
    count(reason) AS rejected_rows, total_paise, trailer_rows, trailer_paise,
    CASE
        WHEN 100 * count(reason) > row_count THEN 'QUARANTINED'
        WHEN row_count = trailer_rows AND total_paise = trailer_paise THEN 'ACCEPTED'
        ELSE 'HELD'
    END AS status
FROM file_trailers
LEFT JOIN partner_rejected_lines USING (vendor, snapshot_date)
GROUP BY vendor, snapshot_date, row_count, total_paise, trailer_rows, trailer_paise
