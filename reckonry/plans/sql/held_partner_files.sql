-- uses: partner_snapshot_approval
WITH known AS (FROM partner_snapshot_approval WHERE snapshot_date <= DATE '2025-06-30')
SELECT * EXCLUDE (is_approved),
    (SELECT max(snapshot_date) FROM known WHERE known.vendor = newest.vendor AND is_approved)
        AS served_date
FROM (SELECT DISTINCT ON (vendor) * FROM known ORDER BY snapshot_date DESC) newest
WHERE NOT is_approved
