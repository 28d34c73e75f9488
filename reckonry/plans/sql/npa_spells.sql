-- uses: loan_daily_backfill loans_current
SELECT loan_id, npa_since_date, max(as_of_date) AS last_npa_date, count(*)::INTEGER AS npa_days,
    max(dpd) AS max_dpd, arg_min(pos_paise, as_of_date) AS entry_pos_paise, loan.lender_id,
    CASE
        WHEN last_npa_date = DATE '2025-06-30' THEN 'OPEN'
        WHEN written_off_date = last_npa_date + 1 THEN 'WRITTEN_OFF'
        WHEN closed_date = last_npa_date + 1 THEN 'CLOSED'
        ELSE 'CURED'
    END AS ended_by
FROM loan_daily_backfill
JOIN loans_current loan USING (loan_id)
WHERE is_npa
GROUP BY loan_id, npa_since_date, loan.lender_id, written_off_date, closed_date
