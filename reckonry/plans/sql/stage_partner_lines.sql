WITH typed AS (
    SELECT _file_name AS file_name, _file_row AS file_row, _file_loaded_at AS file_loaded_at,
        md5(vendor || '|' || vendor_txn_id || '|' || upper(line_type)) AS partner_line_id,
        vendor, business_unit, vendor_txn_id AS vendor_ref, our_payment_ref AS payment_ref,
        our_customer_id AS customer_id, our_loan_id AS entity_id,
        try_cast(regexp_extract(txn_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS business_date,
        try_cast(regexp_extract(snapshot_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS snapshot_date,
        upper(line_type) AS line_type, upper(txn_status) AS vendor_status,
        (100 * try_cast(
            regexp_extract(amount_inr, '^ *[+-]?\d{1,15}(\.\d+)? *$') AS DECIMAL(24, 2)
        ))::BIGINT AS amount_paise
    FROM partner_lines
    LEFT JOIN partner_roster USING (vendor)
)
SELECT *, md5(concat(
    vendor_ref, '|', line_type, '|', payment_ref, '|', customer_id, '|', entity_id, '|',
    business_date, '|', amount_paise, '|', vendor_status
)) AS row_hash
FROM typed
WHERE snapshot_date IS NOT NULL
