-- uses: money_movements partner_records_current
SELECT 'INTERNAL' AS side, item_id, business_unit, vendor, business_date, payment_ref, customer_id,
    amount_paise, NULL::VARCHAR AS vendor_status, event_time_utc AS moment
FROM money_movements
WHERE vendor IS NOT NULL
UNION ALL
SELECT 'PARTNER', partner_line_id, business_unit, vendor, business_date, payment_ref, customer_id,
    amount_paise, vendor_status, business_date::TIMESTAMP
FROM partner_records_current
WHERE line_type = 'TRANSACTION' AND business_date IS NOT NULL
