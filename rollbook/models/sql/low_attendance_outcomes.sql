WITH days AS (SELECT *, date < DATE '2025-02-24' AS is_earlier FROM {{student_days}})
SELECT
    student_id,
    5 * count_if(is_present AND NOT is_earlier) < 4 * count_if(NOT is_earlier) AS low_attendance,
    count_if(is_earlier AND NOT is_present) / count_if(is_earlier) AS baseline
FROM days
GROUP BY student_id
HAVING count(DISTINCT is_earlier) = 2
