-- uses: movements_with_closing
SELECT closed_month, business_unit, vendor, movement_type, closed_at,
    count(*) AS movements, sum(amount_paise)::BIGINT AS amount_paise
FROM movements_with_closing
WHERE loaded_at < closed_at
GROUP BY ALL
