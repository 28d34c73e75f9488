-- uses: latest_versions
SELECT aggregate_id AS claim_id, sequence,
    body ->> '$.customer_id' AS customer_id,
    body ->> '$.data.policy_id' AS policy_id,
    try_cast(regexp_extract(body ->> '$.data.claim_amount_paise', '^-?\d+$') AS BIGINT)
        AS claim_amount_paise,
    body ->> '$.state.status' AS status,
    try_cast(regexp_extract(body ->> '$.state.approved_amount_paise', '^-?\d+$') AS BIGINT)
        AS approved_amount_paise,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(body ->> '$.state.settled_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ
    ))) AS settled_at,
    last_event_type, last_loaded_at
FROM latest_versions
WHERE business_unit = 'insurance' AND topic = 'insurance.claim.events'
