-- uses: reconciliation_full_history
SELECT date_trunc('month', business_date)::DATE AS month_start,
    count(DISTINCT business_date) AS days_with_items,
    days_with_items - count(DISTINCT business_date) FILTER (is_break) AS reconciled_days,
    count(*) FILTER (is_break) AS break_items,
    coalesce(sum(amount_paise) FILTER (is_break), 0)::BIGINT AS break_paise,
    coalesce(list_sort(list(DISTINCT business_date) FILTER (is_break)), []) AS blocking_days,
    break_items = 0 AS can_close
FROM (SELECT *, result NOT LIKE 'MATCHED%' AS is_break FROM reconciliation_full_history)
GROUP BY month_start
