-- uses: reconciliation_items
SELECT *, concat('vendor-ops:', vendor) AS owner,
    (reconciled_for_run_date - business_date)::INTEGER AS age_days
FROM reconciliation_items
WHERE result NOT LIKE 'MATCHED%'
