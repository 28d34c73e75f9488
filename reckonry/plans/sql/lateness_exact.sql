-- uses: messages
-- In place of quantiles, every event's lateness in ascending order.
SELECT business_unit, topic, count(*) AS events, count(*) FILTER (ms > 3600000) AS events_over_1h,
    max(ms) AS max_ms, list(ms ORDER BY ms) AS ascending
FROM (
    SELECT DISTINCT ON (business_unit, topic, event_id) business_unit, topic,
        floor((epoch_us(kafka_ts) - epoch_us(occurred_at)) / 1000)::BIGINT AS ms
    FROM messages
    ORDER BY kafka_ts, occurred_at
)
GROUP BY business_unit, topic
