-- uses: reconciliation_scope
-- Each step lists its pairs from both ends; the last keeps those that start on our side.
WITH by_reference AS (
    SELECT me.side, me.item_id, other.item_id AS twin_id, me.vendor,
        abs(me.business_date - other.business_date) AS day_gap,
        if(
            me.amount_paise = other.amount_paise,
            if(other.vendor_status IN ('FAILED', 'REVERSED'), 'STATUS_DISAGREES', 'MATCHED_EXACT'),
            'AMOUNT_DIFFERS'
        ) AS result
    FROM reconciliation_scope me
    JOIN reconciliation_scope other USING (vendor, payment_ref, dup_rank)
    WHERE me.side != other.side
), single AS (
    FROM reconciliation_scope ANTI JOIN by_reference USING (side, item_id) WHERE dup_rank = 1
), wishes AS (
    SELECT DISTINCT ON (me.side, me.item_id) me.side, me.item_id, other.item_id AS twin_id,
        me.vendor, abs(me.business_date - other.business_date) AS day_gap
    FROM single me
    JOIN single other USING (vendor, customer_id, amount_paise)
    WHERE me.side != other.side AND day_gap <= 2
    ORDER BY day_gap, other.item_id
), granted AS (
    SELECT *, 'MATCHED_SECONDARY'
    FROM wishes wish
    SEMI JOIN wishes answer
        ON answer.item_id = wish.twin_id AND answer.twin_id = wish.item_id
        AND answer.side != wish.side
)
SELECT item_id AS internal_item_id, twin_id AS partner_item_id,
    md5(concat(item_id, '|', twin_id)) AS match_pair_id, vendor, day_gap::INTEGER AS day_gap, result
FROM (FROM by_reference UNION ALL FROM granted)
WHERE side = 'INTERNAL'
