-- uses: stage_partner_lines
-- The lines of each vendor's latest sending per day, numbered among those with the same key.
SELECT *, row_number() OVER (
    PARTITION BY vendor, snapshot_date, file_loaded_at, partner_line_id ORDER BY file_name, file_row
) AS occurrence
FROM stage_partner_lines
QUALIFY file_loaded_at = max(file_loaded_at) OVER (PARTITION BY vendor, snapshot_date)
