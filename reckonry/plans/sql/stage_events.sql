-- uses: messages
SELECT _file_name AS file_name, _file_row AS file_row, _loaded_at AS loaded_at,
    topic, kafka_partition, kafka_offset, event_id, event_type, aggregate_id, sequence,
    occurred_at AS event_time_utc,
    body ->> '$.customer_id' AS customer_id,
    body ->> '$.state.lender_id' AS lender_id,
    try_cast(regexp_extract(body ->> '$.data.amount_paise', '^-?\d+$') AS BIGINT) AS amount_paise,
    body ->> '$.data.payment_ref' AS payment_ref,
    try_cast(regexp_extract(body ->> '$.data.installment_no', '^-?\d+$') AS BIGINT)
        AS installment_no,
    nullif((body -> '$.data')::VARCHAR, 'null') AS data_json,
    nullif((body -> '$.state')::VARCHAR, 'null') AS state_json
FROM messages
WHERE business_unit = 'lending' AND body IS NOT NULL
