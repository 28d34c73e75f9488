-- uses: loan_event_history month_ends
SELECT DISTINCT ON (as_of_date, loan_id) as_of_date, loan_id, sequence, event_id, lender_id,
    state_json ->> '$.status' AS status,
    try_cast(regexp_extract(state_json ->> '$.outstanding_principal_paise', '^-?\d+$') AS BIGINT)
        AS outstanding_principal_paise
FROM loan_event_history
JOIN month_ends ON (loaded_at + INTERVAL 330 MINUTE)::DATE <= as_of_date
ORDER BY sequence DESC, loaded_at, event_id DESC
