-- uses: file_lines partner_snapshot_approval
-- Every record is looked up in every approved file of its vendor; a turn is any difference.
WITH kept AS (
    FROM file_lines WHERE partner_line_id IS NOT NULL AND occurrence = 1
), turns AS (
    SELECT *
    FROM (SELECT vendor, snapshot_date FROM partner_snapshot_approval WHERE is_approved)
    JOIN (SELECT DISTINCT vendor, partner_line_id FROM kept) USING (vendor)
    LEFT JOIN kept USING (vendor, snapshot_date, partner_line_id)
    QUALIFY row_hash IS DISTINCT FROM
        lag(row_hash) OVER (PARTITION BY partner_line_id ORDER BY snapshot_date)
)
SELECT partner_line_id, snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY partner_line_id ORDER BY snapshot_date) AS valid_to,
    business_unit, vendor, business_date, line_type, payment_ref, vendor_ref, customer_id,
    entity_id, amount_paise, vendor_status, row_hash
FROM turns
QUALIFY row_hash IS NOT NULL
