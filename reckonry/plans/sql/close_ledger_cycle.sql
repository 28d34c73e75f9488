-- uses: movements_with_closing
-- A row is written by the first run that has seen it and finds its month closed.
SELECT item_id, if(loaded_at < closed_at, 'FROZEN', 'ADJUSTMENT') AS entry_type, closed_month,
    if(loaded_at < closed_at, closed_month,
        date_trunc('month', loaded_at + INTERVAL 330 MINUTE)::DATE) AS booked_month,
    [
        day
        FOR day IN ['2025-05-15', '2025-06-03', '2025-06-16', '2025-07-02']::DATE[]
        IF loaded_at < day - INTERVAL 330 MINUTE AND closed_at <= day - INTERVAL 330 MINUTE
    ][1] AS written_on,
    business_unit, vendor, business_date, movement_type, direction, amount_paise
FROM movements_with_closing
WHERE written_on IS NOT NULL
