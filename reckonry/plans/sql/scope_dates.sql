-- uses: covered_dates
SELECT business_date + unnest([-2, -1, 0, 1, 2]) AS business_date FROM covered_dates
