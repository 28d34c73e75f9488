-- uses: gateway_settlements money_movements fee_rules
WITH payouts AS (
    SELECT payout_id, max(business_date) AS payout_date, count(*) AS settlements,
        max(payout_net_paise) AS paid_net_paise
    FROM gateway_settlements
    WHERE payout_id IS NOT NULL
    GROUP BY payout_id
), found AS (
    SELECT DISTINCT ON (payout_id, payment_ref) payout_id, movement.amount_paise
    FROM gateway_settlements
    JOIN money_movements movement USING (business_unit, vendor, payment_ref)
    WHERE movement_type = 'RECHARGE'
    ORDER BY event_time_utc, item_id
), grossed AS (
    SELECT payouts.*, count(amount_paise) AS movements,
        coalesce(sum(amount_paise), 0)::BIGINT AS gross_paise
    FROM payouts
    LEFT JOIN found USING (payout_id)
    GROUP BY ALL
)
SELECT payout_id, payout_date, settlements, movements, gross_paise,
    round(gross_paise::DECIMAL(19) * fee_bps::DECIMAL(5) * 0.0001)::BIGINT AS mdr_paise,
    round(mdr_paise * 0.18)::BIGINT AS gst_paise,
    gross_paise - mdr_paise - gst_paise AS expected_net_paise,
    paid_net_paise,
    CASE
        WHEN product_code IS NULL THEN 'NO_RULE'
        WHEN movements < settlements THEN 'INCOMPLETE'
        ELSE if(paid_net_paise = expected_net_paise, 'NET_MATCHES', 'NET_DIFFERS')
    END AS result
FROM grossed
LEFT JOIN (FROM fee_rules WHERE product_code = 'RECHARGE')
    ON payout_date BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
