-- uses: money_movements
-- The closing day is found by listing the next month's first days and taking the second weekday.
SELECT *,
    date_trunc('month', business_date)::DATE AS closed_month,
    [
        last_day(business_date) + n
        FOR n IN [1, 2, 3, 4]
        IF isodow(last_day(business_date) + n) <= 5
    ][2] + INTERVAL 1 DAY - INTERVAL 330 MINUTE AS closed_at
FROM money_movements
WHERE business_date <= DATE '2025-05-31'
