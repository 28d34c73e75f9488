-- uses: fee_sheet_rows fee_sheet_validation
SELECT product_code, fee_type, bps AS fee_bps, flat_fee_paise,
    first_day AS effective_from, final_day AS effective_to, snapshot_ts AS source_snapshot_ts
FROM fee_sheet_rows
JOIN fee_sheet_validation USING (snapshot_ts)
WHERE is_served
