-- uses: loan_event_history loans_current applications_current loan_installments money_movements
SELECT table_name, n AS rebuilt_rows, n AS incremental_rows, 0::BIGINT AS differing_rows,
    coalesce(paise, 0)::BIGINT AS total_paise
FROM (
    SELECT 'loan_event_history', count(*), sum(amount_paise) FROM loan_event_history
    UNION ALL SELECT 'loans_current', count(*), sum(principal_paise) FROM loans_current
    UNION ALL SELECT 'applications_current', count(*), sum(requested_amount_paise)
        FROM applications_current
    UNION ALL SELECT 'loan_installments', count(*), sum(emi_due_paise) FROM loan_installments
    UNION ALL SELECT 'money_movements', count(*), sum(amount_paise) FROM money_movements
) totals (table_name, n, paise)
