-- uses: applications_current
SELECT submitted_date, product_code, channel, count(*) AS applications,
    count(approved_amount_paise) AS approved,
    count(*) FILTER (status = 'REJECTED') AS rejected,
    count(accepted_at) AS accepted,
    count(disbursed_at) AS disbursed,
    count(*) FILTER (status IN ('CANCELLED', 'EXPIRED')) AS dropped,
    sum(COLUMNS('_amount_paise$'))::BIGINT,
    coalesce(sum(date_diff('minute', submitted_at, disbursed_at)), 0)::BIGINT
        AS sum_minutes_submit_to_disburse,
    DATE '2025-06-30' AS measured_on
FROM applications_current
WHERE DATE '2025-06-30' - submitted_date BETWEEN 0 AND 30
GROUP BY submitted_date, product_code, channel
