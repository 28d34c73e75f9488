SELECT DATE '2025-06-21' + n::INTEGER AS business_date FROM range(10) days (n)
