-- uses: loans_current loan_installments
WITH missed AS (
    SELECT *, due_date + k AS day
    FROM (SELECT *, unnest([0, 30, 60, 90]) AS k FROM loan_installments)
    WHERE fully_paid_at IS NULL OR fully_paid_at + INTERVAL 330 MINUTE >= day + 1
)
SELECT loan_id, customer_id, lender_id, product_code,
    date_trunc('month', disbursal_date)::DATE AS cohort_month, disbursal_date, principal_paise,
    status, closed_date, written_off_date, status = 'CANCELLED' AS is_cancelled_cooling_off,
    (SELECT min(due_date) FROM loan_installments own WHERE own.loan_id = loan.loan_id)
        AS first_due_date,
    firsts.* EXCLUDE (loan_id)
FROM loans_current loan
LEFT JOIN (
    SELECT loan_id,
        min(day) FILTER (k = 0) AS first_dpd1_date,
        min(day) FILTER (k = 30) AS first_dpd31_date,
        min(day) FILTER (k = 60) AS first_dpd61_date,
        min(day) FILTER (k = 90) AS first_dpd91_date,
        max(day) FILTER (k = 30 AND installment_no = 1) AS fpd30_date
    FROM missed
    GROUP BY loan_id
) firsts USING (loan_id)
