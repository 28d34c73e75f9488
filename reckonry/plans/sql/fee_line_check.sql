-- uses: partner_records_current loans_current fee_rules
SELECT partner_line_id, vendor, business_date, entity_id, loan.product_code, amount_paise,
    round(principal_paise::DECIMAL(19) * fee_bps::DECIMAL(5) * 0.0001)::BIGINT
        + coalesce(flat_fee_paise, 0) AS expected_paise,
    CASE
        WHEN loan.loan_id IS NULL THEN 'NO_LOAN'
        WHEN rule.product_code IS NULL THEN 'NO_RULE'
        ELSE if(amount_paise = expected_paise, 'FEE_MATCHES', 'FEE_DIFFERS')
    END AS result
FROM partner_records_current
LEFT JOIN loans_current loan ON loan.loan_id = entity_id
LEFT JOIN fee_rules rule
    ON rule.product_code = loan.product_code
    AND business_date BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
WHERE line_type = 'FEE'
