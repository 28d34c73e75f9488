-- uses: messages
WITH declared (topic, section, field_names) AS (VALUES
    ('lending.loan.events', 'data', 'amount_paise payment_ref installment_no lender_id'),
    ('lending.loan.events', 'state', 'loan_id application_id customer_id lender_id product_code
        status principal_paise processing_fee_paise net_disbursed_paise interest_rate_bps apr_bps
        tenure_months emi_paise disbursed_at first_emi_date maturity_date closed_at written_off_at
        outstanding_principal_paise next_emi_date next_emi_paise schedule_version installments'),
    ('lending.loan_application.events', 'data', 'requested_amount_paise product_code channel'),
    ('lending.loan_application.events', 'state', 'product_code channel lender_id status
        requested_amount_paise requested_tenure_months approved_amount_paise
        approved_tenure_months approved_rate_bps rejection_reason submitted_at decided_at
        accepted_at disbursed_at closed_at loan_id'),
    ('insurance.policy.events', 'data', 'premium_paise payment_ref insurer_id'),
    ('insurance.policy.events', 'state', 'status insurer_id sum_assured_paise start_date end_date
        next_premium_date'),
    ('insurance.claim.events', 'data', 'claim_amount_paise policy_id'),
    ('insurance.claim.events', 'state', 'status approved_amount_paise settled_at'),
    ('recharge.order.events', 'data', 'amount_paise payment_ref gateway operator plan_id'),
    ('recharge.order.events', 'state', 'status refund_paise failure_reason'),
    ('customer.profile.events', 'data', 'kyc_status consent_marketing consent_data_sharing city
        phone_token'),
    ('customer.profile.events', 'state', 'kyc_status consent_marketing consent_data_sharing city
        phone_token')
), sightings AS (
    SELECT topic, section, event_id, _loaded_at,
        unnest(json_keys(body, '$.' || section)) AS field_name
    FROM (SELECT *, unnest(['data', 'state']) AS section FROM messages)
)
SELECT topic, section, field_name, count(DISTINCT event_id) AS events,
    min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
    coalesce(list_contains(regexp_split_to_array(field_names, '\s+'), field_name), false)
        AS is_declared
FROM sightings
LEFT JOIN declared USING (topic, section)
GROUP BY topic, section, field_name, field_names
