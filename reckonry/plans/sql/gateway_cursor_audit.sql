-- uses: gateway_page_entries
-- Every chain is walked page by page.
WITH RECURSIVE calls AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(pull_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS pull_date,
        nullif(request_cursor, '') AS request_cursor
    )
    FROM gateway_requests
), links AS (
    SELECT _file_name, pull_date, pull_id, request_cursor, next_cursor
    FROM (
        SELECT DISTINCT ON (_file_name) _file_name, nullif(raw ->> 'next_cursor', '') AS next_cursor
        FROM gateway_page_entries JOIN gateway_pages USING (_file_name, _loaded_at)
        WHERE entries IS NOT NULL
        ORDER BY _loaded_at DESC
    )
    JOIN (
        SELECT DISTINCT ON (_file_name) * FROM calls WHERE http_status = 200
        ORDER BY requested_at DESC, request_id DESC
    ) USING (_file_name)
), reached AS (
    FROM links WHERE request_cursor IS NULL
    UNION
    SELECT links.* FROM reached JOIN links ON links.pull_date = reached.pull_date
        AND links.pull_id = reached.pull_id AND links.request_cursor = reached.next_cursor
), judged AS (
    SELECT *, _file_name IN (SELECT _file_name FROM reached) AS is_reached, EXISTS (
        FROM links following WHERE following.pull_date = page.pull_date
            AND following.pull_id = page.pull_id AND following.request_cursor = page.next_cursor
    ) AS leads_on
    FROM links page
), pulls AS (
    SELECT pull_date, pull_id, count(_file_name) AS pages,
        count(*) FILTER (is_reached) AS reached_pages,
        min(next_cursor) FILTER (is_reached AND NOT leads_on) AS missing_cursor,
        CASE
            WHEN reached_pages = 0 THEN 'NO_FIRST_PAGE'
            WHEN missing_cursor IS NOT NULL THEN 'LOST_PAGE'
            WHEN NOT bool_or(is_reached AND next_cursor IS NULL) THEN 'NO_END'
            WHEN reached_pages < pages THEN 'STRAY_PAGES'
            ELSE 'COMPLETE'
        END AS status
    FROM (SELECT DISTINCT pull_date, pull_id FROM calls WHERE pull_date IS NOT NULL)
    LEFT JOIN judged USING (pull_date, pull_id)
    GROUP BY pull_date, pull_id
)
SELECT *,
    if(bool_and(status = 'COMPLETE') OVER (PARTITION BY pull_date), 'READY', 'BROKEN') AS day_state
FROM pulls
