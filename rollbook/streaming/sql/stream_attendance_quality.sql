SELECT
    date_trunc('hour', created_at) AS hour_start,
    count(*) AS records,
    count(*) - count(attendance_id) AS null_keys,
    count(*) FILTER (status IS NULL OR status NOT IN ('PRESENT', 'ABSENT')) AS bad_statuses,
    count(*) FILTER (ingested_at > created_at + INTERVAL 24 HOURS) AS late_records
FROM attendance_feed
WHERE created_at IS NOT NULL
GROUP BY ALL
