-- uses: movements_with_closing
SELECT closed_month, date_trunc('month', loaded_at + INTERVAL 330 MINUTE)::DATE AS booked_month,
    business_unit, vendor, movement_type,
    count(*) AS movements, sum(amount_paise)::BIGINT AS adjustment_paise
FROM movements_with_closing
WHERE loaded_at >= closed_at
GROUP BY ALL
