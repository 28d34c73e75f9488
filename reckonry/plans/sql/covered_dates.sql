-- uses: restated_dates
SELECT restated_date AS business_date FROM restated_dates
UNION
SELECT DATE '2025-06-30' - days_back::INTEGER FROM range(8) recent (days_back)
