SELECT
    attendance_id,
    class_id,
    (row_number() OVER (PARTITION BY class_id ORDER BY sha256(attendance_id)))::INT AS sample_no,
    marks.student_id,
    marks.attendance_date,
    marks.status,
    _source_file
FROM {{fact_attendance}} AS marks
JOIN {{bronze_attendance}} AS bronze USING (attendance_id)
QUALIFY sample_no <= 20
