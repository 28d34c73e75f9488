-- uses: gateway_page_entries
SELECT DISTINCT ON (partner_line_id)
    md5('PAYGATE-1|' || (entry ->> 'settlement_id') || '|TRANSACTION') AS partner_line_id,
    'recharge' AS business_unit, 'PAYGATE-1' AS vendor,
    try_cast(regexp_extract(entry ->> 'settled_on', '^\d{4}-\d\d-\d\d$') AS DATE) AS business_date,
    'TRANSACTION' AS line_type,
    entry ->> 'payment_ref' AS payment_ref,
    entry ->> 'settlement_id' AS vendor_ref,
    entry ->> 'customer_id' AS customer_id,
    entry ->> 'order_id' AS entity_id,
    (100 * try_cast(
        regexp_extract(entry ->> 'amount', '^ *[+-]?\d{1,15}(\.\d+)? *$') AS DECIMAL(24, 2)
    ))::BIGINT AS amount_paise,
    upper(entry ->> 'status') AS vendor_status,
    ingest_date AS snapshot_date,
    md5(concat(
        vendor_ref, '|', line_type, '|', payment_ref, '|', customer_id, '|', entity_id, '|',
        business_date, '|', amount_paise, '|', vendor_status
    )) AS row_hash,
    entry ->> 'payout_id' AS payout_id,
    (100 * try_cast(
        regexp_extract(entry ->> 'payout_net', '^ *[+-]?\d{1,15}(\.\d+)? *$') AS DECIMAL(24, 2)
    ))::BIGINT AS payout_net_paise
FROM (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM gateway_page_entries
)
WHERE vendor_ref IS NOT NULL
ORDER BY _loaded_at DESC, _file_name DESC, place DESC
