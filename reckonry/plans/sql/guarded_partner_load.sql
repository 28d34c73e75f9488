-- uses: partner_snapshot_approval=merged_files partner_record_history
SELECT vendor, snapshot_date, file_loaded_at, row_count, status,
    count(*) FILTER (status = 'MERGED' AND valid_from = snapshot_date) AS opened_versions,
    count(*) FILTER (status = 'MERGED' AND valid_to = snapshot_date) AS closed_versions,
    count(*) FILTER (is_open) AS open_records,
    coalesce(sum(amount_paise) FILTER (is_open), 0)::BIGINT AS open_paise
FROM (
    SELECT *, valid_from <= snapshot_date AND coalesce(valid_to > snapshot_date, true) AS is_open
    FROM sending_verdicts LEFT JOIN partner_record_history USING (vendor)
)
GROUP BY vendor, snapshot_date, file_loaded_at, row_count, status
