-- uses: partner_sendings
FROM all_lines
SEMI JOIN (FROM partner_sendings WHERE NOT is_skipped) USING (vendor, snapshot_date, file_loaded_at)
