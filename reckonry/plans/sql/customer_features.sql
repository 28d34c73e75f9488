-- uses: money_movements month_ends
SELECT as_of_date, customer_id,
    count(*) FILTER (movement_type = 'DISBURSAL') AS loans_taken,
    sum(if(movement_type = 'DISBURSAL', amount_paise, 0))::BIGINT AS disbursed_paise,
    sum(if(movement_type IN ('EMI_REPAYMENT', 'FORECLOSURE'), amount_paise, 0))::BIGINT
        AS repaid_paise,
    sum(if(movement_type = 'PREMIUM', amount_paise, 0))::BIGINT AS premium_paise,
    count(*) FILTER (movement_type = 'RECHARGE' AND as_of_date - business_date < 90)
        AS recharges_90d,
    sum(if(movement_type = 'RECHARGE' AND as_of_date - business_date < 90, amount_paise, 0))::BIGINT
        AS recharge_paise_90d,
    count(DISTINCT business_unit) AS business_units,
    (as_of_date - max(business_date))::INTEGER AS days_since_last_movement
FROM money_movements
JOIN month_ends
    ON business_date <= as_of_date AND (loaded_at + INTERVAL 330 MINUTE)::DATE <= as_of_date
WHERE customer_id IS NOT NULL
GROUP BY as_of_date, customer_id
