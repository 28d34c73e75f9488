-- uses: loan_event_history loan_installments applications_current money_movements
SELECT check_name, record_id, count(*) AS violations
FROM (
    SELECT 'EVENT_ID_REPEATED', event_id FROM stage_events
    QUALIFY count(*) OVER (PARTITION BY event_id) > 1
    UNION ALL
    SELECT 'AMOUNT_MISSING', event_id FROM loan_event_history
    WHERE event_type IN ('LoanDisbursed', 'EmiPaid') AND amount_paise IS NULL
    UNION ALL
    SELECT 'LOAN_STATUS_UNKNOWN', loan_id FROM loans_current
    WHERE status NOT IN ('ACTIVE', 'CLOSED', 'FORECLOSED', 'CANCELLED', 'WRITTEN_OFF')
    UNION ALL
    SELECT 'APPLICATION_STATUS_UNKNOWN', application_id FROM applications_current
    WHERE status NOT IN
        ('SUBMITTED', 'APPROVED', 'REJECTED', 'ACCEPTED', 'DISBURSED', 'CANCELLED', 'EXPIRED')
    UNION ALL
    SELECT 'INSTALLMENT_INCOMPLETE', loan_id FROM loan_installments
    WHERE installment_no IS NULL OR due_date IS NULL OR emi_due_paise IS NULL
    UNION ALL
    SELECT 'NO_SCHEDULE', loan_id FROM loans_current ANTI JOIN loan_installments USING (loan_id)
    WHERE status = 'ACTIVE'
    UNION ALL
    SELECT 'VENDOR_MISSING', item_id FROM money_movements WHERE vendor IS NULL
) offending (check_name, record_id)
GROUP BY check_name, record_id
