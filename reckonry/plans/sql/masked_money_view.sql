-- uses: money_movements
-- Without customer_token, whose form is free.
SELECT 'finance' AS viewer_role, item_id, business_unit, vendor, business_date, movement_type,
    amount_paise, customer_id, payment_ref
FROM money_movements
UNION ALL
SELECT business_unit || '_analyst', item_id, business_unit, vendor, business_date, movement_type,
    amount_paise, NULL, NULL
FROM money_movements
