-- uses: stage_events
SELECT DISTINCT ON (aggregate_id) aggregate_id AS application_id, sequence, customer_id,
    state_json ->> '$.product_code' AS product_code,
    state_json ->> '$.channel' AS channel,
    lender_id,
    state_json ->> '$.status' AS status,
    try_cast(regexp_extract(state_json ->> '$.requested_amount_paise', '^-?\d+$') AS BIGINT)
        AS requested_amount_paise,
    try_cast(regexp_extract(state_json ->> '$.requested_tenure_months', '^-?\d+$') AS BIGINT)
        AS requested_tenure_months,
    try_cast(regexp_extract(state_json ->> '$.approved_amount_paise', '^-?\d+$') AS BIGINT)
        AS approved_amount_paise,
    try_cast(regexp_extract(state_json ->> '$.approved_tenure_months', '^-?\d+$') AS BIGINT)
        AS approved_tenure_months,
    try_cast(regexp_extract(state_json ->> '$.approved_rate_bps', '^-?\d+$') AS BIGINT)
        AS approved_rate_bps,
    state_json ->> '$.rejection_reason' AS rejection_reason,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(state_json ->> '$.submitted_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ
    ))) AS submitted_at,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(state_json ->> '$.decided_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ
    ))) AS decided_at,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(state_json ->> '$.accepted_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ
    ))) AS accepted_at,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(state_json ->> '$.disbursed_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ
    ))) AS disbursed_at,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(state_json ->> '$.closed_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ
    ))) AS closed_at,
    (submitted_at + INTERVAL 330 MINUTE)::DATE AS submitted_date,
    state_json ->> '$.loan_id' AS loan_id,
    event_type AS last_event_type, loaded_at AS last_loaded_at
FROM stage_events
WHERE topic = 'lending.loan_application.events'
ORDER BY sequence DESC, loaded_at DESC, event_id DESC, file_name DESC, file_row DESC
