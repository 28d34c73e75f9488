-- uses: loans_current applications_current
SELECT disbursal_date, lender_id, product_code, coalesce(applied_by, 'UNKNOWN') AS channel,
    count(*) AS loans_disbursed,
    sum(COLUMNS('^(principal|processing_fee|net_disbursed)_paise'))::BIGINT,
    sum(tenure_months)::BIGINT AS sum_tenure_months,
    sum(interest_rate_bps * principal_paise)::BIGINT AS sum_rate_bps_x_principal_paise,
    count(*) FILTER (status = 'CANCELLED') AS loans_cancelled_cooling_off,
    coalesce(sum(principal_paise) FILTER (status = 'CANCELLED'), 0)::BIGINT
        AS principal_cancelled_paise
FROM loans_current
LEFT JOIN (SELECT application_id, channel AS applied_by FROM applications_current)
    USING (application_id)
WHERE DATE '2025-06-30' - disbursal_date BETWEEN 0 AND 7
GROUP BY ALL
