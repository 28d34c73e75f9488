-- uses: reconciliation_scope reconciliation_pairs covered_dates
SELECT concat(side, ':', item_id) AS item_key, side, item_id, match_pair_id, business_unit, vendor,
    business_date, payment_ref, amount_paise,
    coalesce(
        pair_result,
        if(dup_rank > 1, 'DUPLICATE', NULL),
        if(side = 'PARTNER', 'MISSING_INTERNALLY', NULL),
        if(DATE '2025-06-30' - business_date <= 1, 'TIMING', 'MISSING_AT_PARTNER')
    ) AS result,
    DATE '2025-06-30' AS reconciled_for_run_date
FROM reconciliation_scope
SEMI JOIN covered_dates USING (business_date)
LEFT JOIN (
    SELECT unnest(['INTERNAL', 'PARTNER']) AS side,
        unnest([internal_item_id, partner_item_id]) AS item_id,
        match_pair_id, result AS pair_result
    FROM reconciliation_pairs
) USING (side, item_id)
