-- uses: loan_milestones
-- The scored loans and their outcomes, without the score itself.
SELECT loan_id, disbursal_date,
    CASE WHEN disbursal_date <= DATE '2025-03-02'
        THEN coalesce(first_dpd31_date - disbursal_date <= 120, false)
    END AS defaulted
FROM loan_milestones
WHERE NOT is_cancelled_cooling_off AND first_due_date IS NOT NULL
    AND disbursal_date >= DATE '2024-12-01'
