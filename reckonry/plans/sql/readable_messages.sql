-- uses: messages
-- Copies of an event are numbered in load order, within their table and within their topic.
SELECT *,
    row_number() OVER (
        PARTITION BY business_unit, event_id
        ORDER BY _loaded_at, kafka_offset, _file_name, _file_row
    ) AS copy_in_table,
    row_number() OVER (
        PARTITION BY business_unit, topic, event_id
        ORDER BY _loaded_at, kafka_offset, _file_name, _file_row
    ) AS copy_in_topic
FROM messages
WHERE body IS NOT NULL
