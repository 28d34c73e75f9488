-- uses: messages
SELECT event_id AS item_id, business_unit, body ->> vendor_path AS vendor,
    (occurred_at + INTERVAL 330 MINUTE)::DATE AS business_date, movement_type, direction,
    try_cast(regexp_extract(body ->> amount_path, '^-?\d+$') AS BIGINT) AS amount_paise,
    body ->> '$.data.payment_ref' AS payment_ref,
    body ->> '$.customer_id' AS customer_id,
    aggregate_id AS entity_id, occurred_at AS event_time_utc, _loaded_at AS loaded_at
FROM (
    SELECT *
    FROM messages
    JOIN (VALUES
        ('lending', 'lending.loan.events', '$.state.lender_id', '$.data.amount_paise'),
        ('insurance', 'insurance.policy.events', '$.data.insurer_id', '$.data.premium_paise'),
        ('recharge', 'recharge.order.events', '$.data.gateway', '$.data.amount_paise')
    ) money_topics (business_unit, topic, vendor_path, amount_path) USING (business_unit, topic)
    WHERE body IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY _loaded_at, kafka_offset, _file_name, _file_row, business_unit
    )
)
JOIN (VALUES
    ('LoanDisbursed', 'DISBURSAL', 'OUT'),
    ('EmiPaid', 'EMI_REPAYMENT', 'IN'),
    ('LoanForeclosed', 'FORECLOSURE', 'IN'),
    ('PremiumPaid', 'PREMIUM', 'IN'),
    ('RechargeCompleted', 'RECHARGE', 'IN'),
    ('RefundIssued', 'REFUND', 'OUT')
) kinds (event_type, movement_type, direction) USING (event_type)
WHERE amount_paise IS NOT NULL
