-- uses: latest_versions
SELECT aggregate_id AS loan_id, sequence,
    body ->> '$.state.application_id' AS application_id,
    body ->> '$.customer_id' AS customer_id,
    body ->> '$.state.lender_id' AS lender_id,
    body ->> '$.state.product_code' AS product_code,
    body ->> '$.state.status' AS status,
    try_cast(regexp_extract(body ->> '$.state.principal_paise', '^-?\d+$') AS BIGINT)
        AS principal_paise,
    try_cast(regexp_extract(body ->> '$.state.processing_fee_paise', '^-?\d+$') AS BIGINT)
        AS processing_fee_paise,
    try_cast(regexp_extract(body ->> '$.state.net_disbursed_paise', '^-?\d+$') AS BIGINT)
        AS net_disbursed_paise,
    try_cast(regexp_extract(body ->> '$.state.interest_rate_bps', '^-?\d+$') AS BIGINT)
        AS interest_rate_bps,
    try_cast(regexp_extract(body ->> '$.state.apr_bps', '^-?\d+$') AS BIGINT) AS apr_bps,
    try_cast(regexp_extract(body ->> '$.state.tenure_months', '^-?\d+$') AS BIGINT)
        AS tenure_months,
    try_cast(regexp_extract(body ->> '$.state.emi_paise', '^-?\d+$') AS BIGINT) AS emi_paise,
    try_cast(regexp_extract(body ->> '$.state.outstanding_principal_paise', '^-?\d+$') AS BIGINT)
        AS outstanding_principal_paise,
    try_cast(regexp_extract(body ->> '$.state.next_emi_paise', '^-?\d+$') AS BIGINT)
        AS next_emi_paise,
    try_cast(regexp_extract(body ->> '$.state.next_emi_date', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS next_emi_date,
    try_cast(regexp_extract(body ->> '$.state.first_emi_date', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS first_emi_date,
    try_cast(regexp_extract(body ->> '$.state.maturity_date', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS maturity_date,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(body ->> '$.state.disbursed_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ
    ))) AS disbursed_at,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(body ->> '$.state.closed_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ
    ))) AS closed_at,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(body ->> '$.state.written_off_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ
    ))) AS written_off_at,
    (disbursed_at + INTERVAL 330 MINUTE)::DATE AS disbursal_date,
    (closed_at + INTERVAL 330 MINUTE)::DATE AS closed_date,
    (written_off_at + INTERVAL 330 MINUTE)::DATE AS written_off_date,
    try_cast(regexp_extract(body ->> '$.state.schedule_version', '^-?\d+$') AS BIGINT)
        AS schedule_version,
    last_event_type, occurred_at AS as_of_event_time, last_loaded_at
FROM latest_versions
WHERE business_unit = 'lending' AND topic = 'lending.loan.events'
