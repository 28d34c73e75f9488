-- uses: loan_milestones
WITH loan_months AS (
    SELECT *, date_diff('month', cohort_month, DATE '2025-06-30') AS age,
        unnest(range(61))::INTEGER AS mob
    FROM loan_milestones
    WHERE NOT is_cancelled_cooling_off
), hits AS (
    SELECT *,
        least(last_day(cohort_month + to_months(mob)), DATE '2025-06-30') AS seen_until,
        first_dpd31_date BETWEEN cohort_month AND seen_until AS hit_31,
        first_dpd91_date BETWEEN cohort_month AND seen_until AS hit_91
    FROM loan_months
    WHERE mob <= age
)
SELECT cohort_month, lender_id, product_code, mob, count(*) AS cohort_loans,
    coalesce(sum(principal_paise), 0)::BIGINT AS cohort_principal_paise,
    count(*) FILTER (hit_31) AS loans_ever_dpd31,
    coalesce(sum(principal_paise) FILTER (hit_31), 0)::BIGINT AS principal_ever_dpd31_paise,
    count(*) FILTER (hit_91) AS loans_ever_dpd91,
    coalesce(sum(principal_paise) FILTER (hit_91), 0)::BIGINT AS principal_ever_dpd91_paise,
    count(*) FILTER (fpd30_date BETWEEN cohort_month AND seen_until) AS loans_fpd30,
    mob = age AS is_partial_month,
    DATE '2025-06-30' AS as_of_date
FROM hits
GROUP BY cohort_month, lender_id, product_code, mob, age
