-- uses: loans_current loan_installments
-- Every installment is examined on every day. A run of arrears starts after each clear day.
WITH days AS (
    SELECT loan_id, principal_paise, unnest(generate_series(
        disbursal_date,
        least(DATE '2025-06-30', closed_date - 1, written_off_date - 1),
        INTERVAL 1 DAY
    ))::DATE AS as_of_date
    FROM loans_current
), examined AS (
    SELECT *,
        coalesce(fully_paid_at + INTERVAL 330 MINUTE >= as_of_date + 1, true) AS is_unpaid,
        is_unpaid AND due_date <= as_of_date AS is_overdue,
        if(fully_paid_at IS NULL, greatest(emi_due_paise - paid_paise, 0), emi_due_paise) AS owed
    FROM days
    JOIN loan_installments USING (loan_id)
), balances AS (
    SELECT as_of_date, loan_id, customer_id, lender_id, product_code, disbursal_date,
        date_trunc('month', disbursal_date)::DATE AS cohort_month,
        date_diff('month', disbursal_date, as_of_date)::INTEGER AS mob,
        principal_paise,
        coalesce(sum(principal_due_paise) FILTER (is_unpaid), 0)::BIGINT AS pos_paise,
        coalesce(sum(owed) FILTER (is_overdue), 0)::BIGINT AS overdue_paise,
        count(*) FILTER (is_overdue) AS installments_overdue,
        min(due_date) FILTER (is_overdue) AS oldest_overdue_due_date,
        coalesce(max(as_of_date - due_date + 1) FILTER (is_overdue), 0)::INTEGER AS dpd
    FROM examined
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (dpd = 0) OVER (PARTITION BY loan_id ORDER BY as_of_date) AS run
    FROM balances
), spells AS (
    SELECT *, min(as_of_date) FILTER (dpd > 90)
        OVER (PARTITION BY loan_id, run ORDER BY as_of_date) AS since
    FROM runs
)
SELECT * EXCLUDE (run, since),
    if(since IS NULL, ['CURRENT', 'SMA_0', 'SMA_1', 'SMA_2'][1 + (dpd + 29) // 30], 'NPA')
        AS dpd_bucket,
    since IS NOT NULL AS is_npa,
    since AS npa_since_date
FROM spells
