-- uses: disbursals_daily collections_daily vintage_curves roll_rates
WITH terms (metric, lender, above, below) AS (
    SELECT 'AVG_TICKET_PAISE', lender_id, principal_paise, loans_disbursed FROM disbursals_daily
    UNION ALL
    SELECT 'WEIGHTED_RATE_BPS', lender_id, sum_rate_bps_x_principal_paise, principal_paise
    FROM disbursals_daily
    UNION ALL
    SELECT 'COLLECTION_EFFICIENCY', lender_id, paid_on_time_paise, emi_due_paise
    FROM collections_daily
    UNION ALL
    SELECT 'BOUNCE_RATE', lender_id, bounced_installments, installments_due FROM collections_daily
    UNION ALL
    SELECT 'VINTAGE_30_RATE', lender_id, principal_ever_dpd31_paise, cohort_principal_paise
    FROM vintage_curves
    WHERE mob = 6
    UNION ALL
    SELECT 'ROLL_RATE', lender_id,
        if(list_position(ladder, to_bucket) > list_position(ladder, from_bucket), loans, 0), loans
    FROM (
        SELECT *, ['CURRENT', 'SMA_0', 'SMA_1', 'SMA_2', 'NPA', 'WRITTEN_OFF'] AS ladder
        FROM roll_rates
    )
    WHERE as_of_month = DATE '2025-06-01'
)
SELECT metric, is_total, if(is_total, NULL, lender) AS lender_id,
    coalesce(sum(above), 0)::BIGINT AS numerator, coalesce(sum(below), 0)::BIGINT AS denominator,
    numerator / nullif(denominator, 0) AS ratio
FROM (SELECT *, unnest([false, true]) AS is_total FROM terms)
GROUP BY metric, is_total, lender_id
