-- uses: loan_daily
SELECT *, pos_30_paise / nullif(pos_paise, 0) AS par30, pos_90_paise / nullif(pos_paise, 0) AS par90
FROM (
    SELECT grain,
        if(grain = 'TOTAL', NULL, lender_id) AS lender_id,
        if(grain = 'PRODUCT', product_code, NULL) AS product_code,
        count(*) AS loans, sum(pos_paise)::BIGINT AS pos_paise,
        sum(if(dpd > 30 OR is_npa, pos_paise, 0))::BIGINT AS pos_30_paise,
        sum(if(is_npa, pos_paise, 0))::BIGINT AS pos_90_paise
    FROM (SELECT *, unnest(['PRODUCT', 'LENDER', 'TOTAL']) AS grain FROM loan_daily)
    GROUP BY 1, 2, 3
)
