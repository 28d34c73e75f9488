-- uses: reconciliation_items
SELECT business_unit, vendor, business_date, side,
    count(*) AS total_items, sum(amount_paise)::BIGINT AS total_paise,
    count(*) FILTER (result LIKE 'MATCHED%') AS matched_items,
    coalesce(sum(amount_paise) FILTER (result LIKE 'MATCHED%'), 0)::BIGINT AS matched_paise,
    total_items - matched_items AS break_items,
    coalesce(total_paise, 0) - matched_paise AS break_paise,
    if(break_items > 0, 'BREAKS_OPEN', 'RECONCILED') AS status
FROM reconciliation_items
GROUP BY business_unit, vendor, business_date, side
