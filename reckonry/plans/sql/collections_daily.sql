-- uses: loan_installments
SELECT due_date, lender_id, product_code, count(*) AS installments_due,
    sum(emi)::BIGINT AS emi_due_paise,
    count(*) FILTER (paid_on <= due_date) AS paid_on_time_installments,
    coalesce(sum(emi) FILTER (paid_on <= due_date), 0)::BIGINT AS paid_on_time_paise,
    count(*) FILTER (paid_on <= DATE '2025-06-30') AS paid_by_measure_installments,
    (sum(least(paid_paise, emi)) FILTER (emi IS NOT NULL))::BIGINT AS collected_paise,
    count(*) FILTER (bounce_count > 0) AS bounced_installments,
    DATE '2025-06-30' AS measured_on
FROM (
    SELECT *, emi_due_paise AS emi, (fully_paid_at + INTERVAL 330 MINUTE)::DATE AS paid_on
    FROM loan_installments
)
WHERE DATE '2025-06-30' - due_date BETWEEN 0 AND 35 AND loan_status != 'CANCELLED'
GROUP BY due_date, lender_id, product_code
