-- uses: latest_versions
SELECT aggregate_id AS order_id, sequence,
    body ->> '$.customer_id' AS customer_id,
    body ->> '$.state.status' AS status,
    try_cast(regexp_extract(body ->> '$.state.refund_paise', '^-?\d+$') AS BIGINT) AS refund_paise,
    body ->> '$.state.failure_reason' AS failure_reason,
    body ->> '$.data.gateway' AS gateway,
    body ->> '$.data.operator' AS operator,
    body ->> '$.data.plan_id' AS plan_id,
    try_cast(regexp_extract(body ->> '$.data.amount_paise', '^-?\d+$') AS BIGINT)
        AS last_amount_paise,
    last_event_type, last_loaded_at
FROM latest_versions
WHERE business_unit = 'recharge' AND topic = 'recharge.order.events'
