SELECT
    status,
    count(*) AS records,
    count(DISTINCT source_file) AS files,
    min(ingested_at) AS first_load,
    max(ingested_at) AS last_load
FROM attendance_feed
WHERE status IS NULL OR status NOT IN ('PRESENT', 'ABSENT')
GROUP BY ALL
