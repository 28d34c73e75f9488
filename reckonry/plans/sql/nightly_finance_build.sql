-- uses: reconciliation_daily publish_status
SELECT *, (
    SELECT finance_status = 'FINAL' FROM publish_status WHERE business_date = DATE '2025-06-30'
) AS is_final
FROM reconciliation_daily
