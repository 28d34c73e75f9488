-- uses: portfolio_daily internal_gate
SELECT *,
    (SELECT bool_and(is_complete) FROM internal_gate WHERE business_date = as_of_date) AS is_final
FROM portfolio_daily
WHERE as_of_date = DATE '2025-06-30'
