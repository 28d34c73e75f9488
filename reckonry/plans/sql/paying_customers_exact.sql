-- uses: money_movements
SELECT date_trunc('month', business_date)::DATE AS month_start, scope AS business_unit,
    count(*) AS movements, sum(amount_paise)::BIGINT AS amount_paise,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, unnest([business_unit, 'ALL']) AS scope FROM money_movements)
WHERE direction = 'IN' AND customer_id IS NOT NULL
GROUP BY month_start, scope
