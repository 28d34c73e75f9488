-- uses: loans_current loan_installments
-- Without event_id and payload, whose form is free.
SELECT loan_id AS aggregate_id, sequence + 1 AS sequence, customer_id,
    upcoming.due_date AS next_emi_date, upcoming.owed AS next_emi_paise,
    coalesce(nested.schedule, []) AS installments
FROM loans_current
LEFT JOIN (
    SELECT DISTINCT ON (loan_id) loan_id, due_date, emi_due_paise - paid_paise AS owed
    FROM loan_installments
    WHERE fully_paid_at IS NULL AND due_date IS NOT NULL
    ORDER BY due_date, schedule_position
) upcoming USING (loan_id)
LEFT JOIN (
    SELECT loan_id, list(
        struct_pack(installment_no, due_date, emi_due_paise, paid_paise, fully_paid_at)
        ORDER BY installment_no NULLS LAST, schedule_position
    ) AS schedule
    FROM loan_installments
    GROUP BY loan_id
) nested USING (loan_id)
