-- uses: messages
SELECT business_unit, topic, kafka_partition,
    1 + lag(kafka_offset) OVER (
        PARTITION BY business_unit, topic, kafka_partition ORDER BY kafka_offset, kafka_ts
    ) AS first_missing,
    kafka_offset - 1 AS last_missing,
    kafka_offset - first_missing AS missing_offsets,
    kafka_ts AS resumed_at
FROM messages
QUALIFY missing_offsets > 0
