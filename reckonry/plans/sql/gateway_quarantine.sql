-- uses: gateway_page_entries
-- Without content, whose form is free.
SELECT _file_name AS file_name, _loaded_at AS loaded_at, 0 AS position,
    if(raw IS NULL OR trim(raw, ' ') = '', 'EMPTY', 'MALFORMED') AS reason
FROM gateway_page_entries
JOIN gateway_pages USING (_file_name, _loaded_at)
WHERE entries IS NULL
UNION ALL
SELECT _file_name, _loaded_at, place::INTEGER, 'NO_ID'
FROM (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM gateway_page_entries
)
WHERE (entry ->> 'settlement_id') IS NULL
