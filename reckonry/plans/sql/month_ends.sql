SELECT DISTINCT last_day(day::DATE) AS as_of_date
FROM generate_series(DATE '2000-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) months (day)
