-- uses: partner_record_history
SELECT * EXCLUDE (valid_from, valid_to), valid_from
FROM partner_record_history
WHERE DATE '2025-06-24' BETWEEN valid_from AND coalesce(valid_to - 1, DATE '2025-06-24')
