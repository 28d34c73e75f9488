-- uses: fee_sheet_rows
WITH pulls AS (
    SELECT snapshot_ts, count(*) AS sheet_rows,
        count(*) FILTER (product_rows != 1) AS bad_product,
        count(*) FILTER (bps IS NULL OR bps > 10000) AS bad_bps,
        count(flat_fee_inr) FILTER (flat_fee_paise IS NULL OR flat_fee_paise < 0) AS bad_flat_fee,
        count(*) FILTER (
            first_day IS NULL OR final_day < first_day
            OR (effective_to IS NOT NULL AND final_day IS NULL)
        ) AS bad_dates,
        greatest(bad_product, bad_bps, bad_flat_fee, bad_dates) = 0 AS is_valid
    FROM fee_sheet_rows
    GROUP BY snapshot_ts
)
SELECT *,
    is_valid AND snapshot_ts = max(snapshot_ts) OVER (PARTITION BY is_valid) AS is_served,
    NOT is_valid AND snapshot_ts = max(snapshot_ts) OVER () AS needs_alert
FROM pulls
