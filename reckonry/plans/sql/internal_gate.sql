-- uses: gated_days offset_continuity hop_counts
WITH windows AS (
    SELECT business_date, unnest(['lending', 'insurance', 'recharge', 'customer']) AS unit,
        business_date - INTERVAL 330 MINUTE AS opens, opens + INTERVAL 25 HOUR AS closes
    FROM gated_days
), findings (business_unit, moment, kind) AS (
    SELECT business_unit, resumed_at, 'gap' FROM offset_continuity
    UNION ALL
    SELECT business_unit, ingest_date + to_hours(ingest_hour) - INTERVAL 330 MINUTE, 'mismatch'
    FROM hop_counts
    WHERE NOT is_match
    UNION ALL
    SELECT business_unit, probed_at,
        if(probed_at - last_beat_at <= INTERVAL 60 SECOND, 'live probe', 'stale probe')
    FROM heartbeat_probes
)
SELECT business_date, unit AS business_unit,
    count(*) FILTER (kind = 'gap') AS offset_gaps,
    count(*) FILTER (kind = 'mismatch') AS mismatched_hours,
    count(*) FILTER (kind LIKE '%probe') AS probes,
    count(*) FILTER (kind = 'stale probe') AS stale_probes,
    coalesce(bool_and(kind = 'live probe'), false) AS is_complete
FROM windows
LEFT JOIN findings ON findings.business_unit = unit AND moment >= opens AND moment < closes
GROUP BY business_date, unit
