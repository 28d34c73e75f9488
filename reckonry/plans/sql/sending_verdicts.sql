-- uses: stage_partner_lines=unskipped_lines size_check=partner_snapshot_approval
-- uses: partner_control_totals partner_header_check
SELECT vendor, snapshot_date, file_loaded_at, sending.row_count,
    CASE
        WHEN is_skipped THEN 'SKIPPED'
        WHEN file_loaded_at < max(file_loaded_at) FILTER (NOT is_skipped)
            OVER (PARTITION BY vendor, snapshot_date) THEN 'SUPERSEDED'
        WHEN is_held THEN 'BAD_HEADER'
        WHEN totals.status != 'ACCEPTED' THEN totals.status
        WHEN NOT is_approved THEN 'SIZE_JUMP'
        ELSE 'MERGED'
    END AS status
FROM partner_sendings sending
JOIN size_check USING (vendor, snapshot_date)
JOIN partner_control_totals totals USING (vendor, snapshot_date)
LEFT JOIN partner_header_check USING (vendor, snapshot_date)
