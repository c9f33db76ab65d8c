WITH RECURSIVE
enrolments AS (
    SELECT DISTINCT student_id, class_id
    FROM student_feed
    WHERE student_id IS NOT NULL AND class_id IS NOT NULL
),
links AS (
    SELECT DISTINCT one.class_id, other.class_id AS partner
    FROM enrolments AS one
    JOIN enrolments AS other USING (student_id)
),
reached AS (
    FROM links
    UNION
    SELECT reached.class_id, links.partner
    FROM reached
    JOIN links ON links.class_id = reached.partner
),
members AS (
    SELECT class_id, min(partner) AS group_id, count(*) AS group_classes FROM reached GROUP BY ALL
),
sizes AS (
    SELECT group_id, count(DISTINCT student_id) AS group_students
    FROM members
    JOIN enrolments USING (class_id)
    GROUP BY ALL
)
FROM members JOIN sizes USING (group_id)
