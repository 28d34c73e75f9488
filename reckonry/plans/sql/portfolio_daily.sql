-- uses: loan_daily_backfill
SELECT as_of_date, lender_id, product_code, dpd_bucket, count(*) AS loans,
    sum(COLUMNS('^(pos|overdue)_paise'))::BIGINT
FROM loan_daily_backfill
GROUP BY ALL
