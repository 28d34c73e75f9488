-- uses: loans_current loan_installments
SELECT customer_id,
    count(*) FILTER (status = 'ACTIVE') AS active_loans,
    coalesce(sum(outstanding_principal_paise) FILTER (status = 'ACTIVE'), 0)::BIGINT
        AS total_outstanding_principal_paise,
    any_value(due_date) AS earliest_unpaid_due_date,
    any_value(owed)::BIGINT AS amount_due_on_earliest_paise,
    max(last_loaded_at) AS source_loaded_at
FROM loans_current
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) customer_id, due_date,
        sum(if(paid_paise > emi_due_paise, 0, emi_due_paise - paid_paise)) AS owed
    FROM loan_installments
    WHERE loan_status = 'ACTIVE' AND fully_paid_at IS NULL AND due_date IS NOT NULL
    GROUP BY customer_id, due_date
    ORDER BY due_date
) USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
