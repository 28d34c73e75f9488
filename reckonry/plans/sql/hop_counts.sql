-- uses: messages readable_messages
WITH loaded AS (
    SELECT business_unit, kafka_ts, copy_in_table FROM readable_messages
    UNION ALL SELECT business_unit, kafka_ts, 0 FROM messages WHERE body IS NULL
), facts AS (
    SELECT source_name AS business_unit,
        try_cast(regexp_extract(path, 'ingest_date=(\d{4}-\d\d-\d\d)(/|$)', 1) AS DATE)
            AS ingest_date,
        try_cast(regexp_extract(path, 'ingest_hour=(\d\d?)/', 1) AS INTEGER) AS ingest_hour,
        record_count, NULL AS copy_in_table
    FROM (SELECT DISTINCT ON (path) * FROM landed_files ORDER BY landed_at DESC)
    WHERE file_kind = 'EVENTS' AND ingest_date IS NOT NULL AND ingest_hour < 24
    UNION ALL
    SELECT business_unit, (kafka_ts + INTERVAL 330 MINUTE)::DATE,
        hour(kafka_ts + INTERVAL 330 MINUTE)::INTEGER, NULL, copy_in_table
    FROM loaded
)
SELECT business_unit, ingest_date, ingest_hour,
    coalesce(sum(record_count), 0)::BIGINT AS listed_records,
    count(copy_in_table) AS loaded_rows,
    count(*) FILTER (copy_in_table = 0) AS unreadable_rows,
    count(*) FILTER (copy_in_table > 1) AS repeated_rows,
    count(*) FILTER (copy_in_table = 1) AS kept_events,
    listed_records = loaded_rows AS is_match
FROM facts
GROUP BY business_unit, ingest_date, ingest_hour
