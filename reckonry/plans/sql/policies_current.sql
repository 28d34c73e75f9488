-- uses: latest_versions
SELECT aggregate_id AS policy_id, sequence,
    body ->> '$.customer_id' AS customer_id,
    body ->> '$.state.insurer_id' AS insurer_id,
    body ->> '$.state.status' AS status,
    try_cast(regexp_extract(body ->> '$.state.sum_assured_paise', '^-?\d+$') AS BIGINT)
        AS sum_assured_paise,
    try_cast(regexp_extract(body ->> '$.state.start_date', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS start_date,
    try_cast(regexp_extract(body ->> '$.state.end_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date,
    try_cast(regexp_extract(body ->> '$.state.next_premium_date', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS next_premium_date,
    last_event_type, last_loaded_at
FROM latest_versions
WHERE business_unit = 'insurance' AND topic = 'insurance.policy.events'
