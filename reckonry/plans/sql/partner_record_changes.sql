-- uses: partner_record_history
SELECT this.partner_line_id, this.valid_from AS change_date,
    if(earlier.valid_from IS NULL, 'NEW', 'CHANGED') AS change_type,
    this.vendor, this.business_date, earlier.business_date AS prior_business_date,
    this.amount_paise, this.vendor_status, this.row_hash
FROM partner_record_history this
ASOF LEFT JOIN partner_record_history earlier
    ON this.partner_line_id = earlier.partner_line_id AND this.valid_from > earlier.valid_from
UNION ALL
SELECT partner_line_id, valid_to, 'REMOVED', vendor, business_date, NULL,
    amount_paise, vendor_status, row_hash
FROM partner_record_history ended
ANTI JOIN partner_record_history successor
    ON successor.partner_line_id = ended.partner_line_id AND successor.valid_from = ended.valid_to
WHERE valid_to IS NOT NULL
