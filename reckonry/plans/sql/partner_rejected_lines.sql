-- uses: file_lines
SELECT file_name, file_row, file_loaded_at, line.vendor, line.snapshot_date,
    CASE
        WHEN partner_line_id IS NULL THEN 'NO_KEY'
        WHEN occurrence > 1 THEN 'REPEATED_KEY'
        WHEN business_date IS NULL THEN 'BAD_DATE'
        WHEN amount_paise IS NULL THEN 'BAD_AMOUNT'
    END AS reason,
    sent.vendor_txn_id, sent.line_type, sent.txn_date, sent.amount_inr
FROM file_lines line
JOIN partner_lines sent
    ON _file_name = file_name AND _file_row = file_row AND _file_loaded_at = file_loaded_at
WHERE reason IS NOT NULL
