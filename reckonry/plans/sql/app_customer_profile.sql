-- uses: customer_profiles_current customer_loan_summary policies_current recharge_orders_current
SELECT customer_id, kyc_status, consent_marketing,
    coalesce(active_loans, 0) AS active_loans,
    coalesce(total_outstanding_principal_paise, 0) AS total_outstanding_principal_paise,
    earliest_unpaid_due_date, amount_due_on_earliest_paise,
    coalesce(policies.active, 0) AS active_policies,
    coalesce(policies.assured, 0)::BIGINT AS sum_assured_paise,
    coalesce(recharges.completed, 0) AS completed_recharges,
    greatest(last_loaded_at, source_loaded_at, policies.newest, recharges.newest) AS data_as_of
FROM customer_profiles_current
FULL JOIN customer_loan_summary USING (customer_id)
FULL JOIN (
    SELECT customer_id, count(*) FILTER (status = 'ACTIVE') AS active,
        sum(sum_assured_paise) FILTER (status = 'ACTIVE') AS assured, max(last_loaded_at) AS newest
    FROM policies_current
    GROUP BY customer_id
) policies USING (customer_id)
FULL JOIN (
    SELECT customer_id, count(*) FILTER (status = 'COMPLETED') AS completed,
        max(last_loaded_at) AS newest
    FROM recharge_orders_current
    GROUP BY customer_id
) recharges USING (customer_id)
WHERE customer_id IS NOT NULL
