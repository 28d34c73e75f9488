-- uses: source_items scope_dates
SELECT * EXCLUDE (moment),
    if(
        payment_ref IS NULL,
        1,
        count(*) OVER (PARTITION BY side, vendor, payment_ref ORDER BY moment, item_id)
    )::INTEGER AS dup_rank
FROM source_items
SEMI JOIN scope_dates USING (business_date)
