-- uses: loan_daily_backfill loans_current
SELECT opening.as_of_date + 1 AS as_of_month, opening.lender_id, opening.product_code,
    opening.dpd_bucket AS from_bucket,
    coalesce(
        closing.dpd_bucket,
        if(written_off_date <= month_end, 'WRITTEN_OFF', NULL),
        if(closed_date <= month_end, 'CLOSED', 'NOT_IN_SNAPSHOT')
    ) AS to_bucket,
    count(*) AS loans, sum(opening.pos_paise)::BIGINT AS from_pos_paise
FROM (
    SELECT *, last_day(as_of_date + 1) AS month_end
    FROM loan_daily_backfill
    WHERE day(as_of_date + 1) = 1 AND month_end <= DATE '2025-06-30'
) opening
JOIN loans_current USING (loan_id)
LEFT JOIN loan_daily_backfill closing
    ON closing.loan_id = opening.loan_id AND closing.as_of_date = month_end
GROUP BY ALL
