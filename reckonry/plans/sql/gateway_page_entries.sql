-- entries is null for a page that is no JSON object with a data array.
SELECT _file_name, _loaded_at,
    try_cast(regexp_extract(_file_name, 'ingest_date=(\d{4}-\d\d-\d\d)(/|$)', 1) AS DATE)
        AS ingest_date,
    CASE WHEN json_valid(raw) THEN
        if(json_type(raw, '$.data') = 'ARRAY', json_extract(raw, '$.data[*]'), NULL)
    END AS entries
FROM gateway_pages
