WITH cells AS (
    SELECT snapshot_ts,
        nullif(trim(COLUMNS('product_code|fee_type|fee_bps|flat_fee_inr|effective_.*'), ' '), '')
    FROM fee_sheet
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY snapshot_ts)
)
SELECT *,
    count(product_code) OVER (PARTITION BY snapshot_ts, product_code) AS product_rows,
    try_cast(regexp_extract(fee_bps, '^\d+$') AS BIGINT) AS bps,
    (100 * try_cast(
        regexp_extract(flat_fee_inr, '^ *[+-]?\d{1,15}(\.\d+)? *$') AS DECIMAL(24, 2)
    ))::BIGINT AS flat_fee_paise,
    try_cast(regexp_extract(effective_from, '^\d{4}-\d\d-\d\d$') AS DATE) AS first_day,
    try_cast(regexp_extract(effective_to, '^\d{4}-\d\d-\d\d$') AS DATE) AS final_day
FROM cells
