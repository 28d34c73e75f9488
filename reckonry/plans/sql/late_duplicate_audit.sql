-- uses: readable_messages
SELECT business_unit, event_id, original.event_type, original.aggregate_id,
    original._loaded_at AS first_loaded_at, max(again._loaded_at) AS last_loaded_at,
    count(*) AS copies,
    count(*) FILTER (again._loaded_at > original._loaded_at + INTERVAL 192 HOUR) AS late_copies
FROM readable_messages original
JOIN readable_messages again USING (business_unit, event_id)
WHERE original.copy_in_table = 1
GROUP BY ALL
HAVING late_copies > 0
