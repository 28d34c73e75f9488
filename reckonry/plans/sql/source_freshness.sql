-- uses: messages
SELECT business_unit, max(_loaded_at) AS data_as_of, max(kafka_ts) AS newest_arrival,
    date_sub('second', data_as_of, TIMESTAMP '2025-07-01 18:00:00') AS age_seconds,
    CASE
        WHEN age_seconds IS NULL OR age_seconds > 3600 THEN 'ERROR'
        WHEN age_seconds > 1800 THEN 'WARN'
        ELSE 'PASS'
    END AS status
FROM (SELECT unnest(['lending', 'insurance', 'recharge', 'customer']) AS business_unit)
LEFT JOIN (FROM messages WHERE _loaded_at <= TIMESTAMP '2025-07-01 18:00:00') USING (business_unit)
GROUP BY business_unit
