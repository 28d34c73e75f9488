-- uses: partner_record_changes
SELECT restated_date, count(*) AS changes, count(DISTINCT vendor) AS vendors,
    DATE '2025-06-30' - restated_date NOT BETWEEN 0 AND 7 AS is_outside_window
FROM (
    SELECT vendor, unnest(list_distinct([business_date, prior_business_date])) AS restated_date
    FROM partner_record_changes
    WHERE DATE '2025-06-30' - change_date BETWEEN 0 AND 7
)
GROUP BY restated_date
