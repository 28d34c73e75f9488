-- uses: reconciliation_items
SELECT vendor, count(*) AS total_items,
    count(*) FILTER (result = 'MATCHED_EXACT') AS exact_items,
    count(*) FILTER (result = 'MATCHED_SECONDARY') AS secondary_items,
    total_items - exact_items - secondary_items AS break_items,
    (exact_items + secondary_items) / total_items AS match_rate
FROM reconciliation_items
GROUP BY vendor
