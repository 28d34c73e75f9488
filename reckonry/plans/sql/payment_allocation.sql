-- uses: loan_event_history loan_installments
WITH counted AS (
    FROM loan_event_history
    WHERE event_type = 'EmiPaid' AND amount_paise > 0
    QUALIFY payment_ref IS NULL OR 1 = row_number() OVER (
        PARTITION BY loan_id, payment_ref ORDER BY event_time_utc, event_id
    )
), accumulated AS (
    SELECT loan_id, installment_no, amount_paise, event_time_utc,
        sum(amount_paise) OVER (
            PARTITION BY loan_id, installment_no ORDER BY event_time_utc, event_id
        ) AS so_far
    FROM counted
)
SELECT loan_id, schedule_position, installment_no,
    count(amount_paise) AS payments,
    coalesce(sum(amount_paise), 0)::BIGINT AS allocated_paise,
    min(event_time_utc) FILTER (so_far >= emi_due_paise) AS settled_at,
    if(emi_due_paise < allocated_paise, 0, emi_due_paise - allocated_paise) AS remaining_paise,
    allocated_paise = paid_paise AS agrees_with_service
FROM loan_installments
LEFT JOIN accumulated USING (loan_id, installment_no)
GROUP BY loan_id, schedule_position, installment_no, emi_due_paise, paid_paise
