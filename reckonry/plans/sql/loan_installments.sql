-- uses: latest_versions loans_current
SELECT loan_id, place::INTEGER AS schedule_position,
    try_cast(regexp_extract(item ->> '$.installment_no', '^-?\d+$') AS BIGINT) AS installment_no,
    try_cast(regexp_extract(item ->> '$.due_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS due_date,
    try_cast(regexp_extract(item ->> '$.principal_due_paise', '^-?\d+$') AS BIGINT)
        AS principal_due_paise,
    try_cast(regexp_extract(item ->> '$.interest_due_paise', '^-?\d+$') AS BIGINT)
        AS interest_due_paise,
    try_cast(regexp_extract(item ->> '$.emi_due_paise', '^-?\d+$') AS BIGINT) AS emi_due_paise,
    coalesce(try_cast(regexp_extract(item ->> '$.paid_paise', '^-?\d+$') AS BIGINT), 0)
        AS paid_paise,
    make_timestamp(epoch_us(try_cast(
        regexp_extract(item ->> '$.fully_paid_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ
    ))) AS fully_paid_at,
    coalesce(try_cast(regexp_extract(item ->> '$.bounce_count', '^-?\d+$') AS BIGINT), 0)
        AS bounce_count,
    item ->> '$.last_bounce_reason' AS last_bounce_reason,
    customer_id, lender_id, product_code, status AS loan_status, disbursal_date,
    sequence AS loan_sequence, last_loaded_at AS loan_loaded_at
FROM loans_current
JOIN (
    SELECT aggregate_id AS loan_id,
        unnest(body -> '$.state.installments[*]') AS item,
        generate_subscripts(body -> '$.state.installments[*]', 1) AS place
    FROM latest_versions
    WHERE business_unit = 'lending' AND topic = 'lending.loan.events'
) USING (loan_id)
