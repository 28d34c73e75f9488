-- uses: loan_daily_backfill
SELECT * FROM loan_daily_backfill WHERE as_of_date = DATE '2025-06-30'
