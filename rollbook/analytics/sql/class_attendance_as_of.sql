WITH
roster AS (
    SELECT student_id, ingested_at, coalesce(class_id, 'UNKNOWN') AS listed FROM {{roster_per_load}}
),
placed AS (
    SELECT
        student_id,
        date,
        is_present,
        class_id AS class_now,
        coalesce(
            arg_max(listed, ingested_at) FILTER (ingested_at::DATE <= date),
            arg_min(listed, ingested_at)
        ) AS class_then
    FROM {{student_days}} AS marked
    JOIN roster USING (student_id)
    GROUP BY ALL
)
SELECT
    class_then AS class_id,
    date,
    count(*) AS students,
    count(*) FILTER (is_present) AS present_count,
    count(*) FILTER (class_now <> class_then) AS moved_students,
    (round(100 * present_count / students) / 100)::DECIMAL(5, 2) AS attendance_rate
FROM placed
GROUP BY class_then, date
