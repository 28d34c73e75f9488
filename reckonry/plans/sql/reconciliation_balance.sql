-- uses: source_items covered_dates reconciliation_daily
SELECT source.* EXCLUDE (src_paise), total_items AS item_count, src_paise,
    coalesce(total_paise, 0) AS item_paise, matched_paise, break_paise, true AS is_balanced
FROM (
    SELECT business_unit, vendor, business_date, side, count(*) AS src_items,
        coalesce(sum(amount_paise), 0)::BIGINT AS src_paise
    FROM source_items
    SEMI JOIN covered_dates USING (business_date)
    GROUP BY business_unit, vendor, business_date, side
) source
JOIN reconciliation_daily daily USING (vendor, business_date, side)
WHERE source.business_unit IS NOT DISTINCT FROM daily.business_unit
