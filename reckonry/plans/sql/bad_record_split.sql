-- uses: messages
SELECT business_unit, _file_name AS file_name, _file_row AS file_row, _loaded_at AS loaded_at,
    topic, kafka_partition, kafka_offset, event_id, payload,
    if(payload IS NULL OR trim(payload, ' ') = '', 'EMPTY', 'MALFORMED') AS reason,
    EXISTS (
        FROM messages good
        WHERE good.body IS NOT NULL
            AND good.business_unit = bad.business_unit AND good.event_id = bad.event_id
    ) AS has_good_copy
FROM messages bad
WHERE body IS NULL
