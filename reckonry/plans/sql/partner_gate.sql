-- uses: gated_days gateway_page_entries partner_snapshot_approval
-- uses: partner_header_check partner_control_totals
SELECT snapshot_date AS business_date, vendor, feed,
    CASE
        WHEN feed = 'API' THEN if(
            snapshot_date IN (SELECT ingest_date FROM gateway_page_entries WHERE entries NOT NULL),
            'READY',
            'MISSING'
        )
        WHEN row_count IS NULL THEN 'MISSING'
        WHEN is_held THEN 'BAD_HEADER'
        WHEN NOT is_approved THEN 'NOT_APPROVED'
        WHEN status != 'ACCEPTED' THEN 'CONTROL_FAILED'
        ELSE 'READY'
    END AS gate_state
FROM (
    SELECT vendor, feed, unnest((SELECT list(business_date) FROM gated_days)) AS snapshot_date
    FROM partner_roster
)
LEFT JOIN partner_snapshot_approval USING (vendor, snapshot_date)
LEFT JOIN partner_header_check USING (vendor, snapshot_date)
LEFT JOIN partner_control_totals USING (vendor, snapshot_date)
