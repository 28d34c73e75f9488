-- uses: messages
-- Without run_id and code_version, whose form is free.
SELECT time_bucket(INTERVAL 15 MINUTE, _loaded_at) AS run_start, business_unit,
    count(DISTINCT _file_name) AS input_files, count(*) AS input_rows,
    min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival, max(_loaded_at) AS data_as_of
FROM messages
GROUP BY run_start, business_unit
