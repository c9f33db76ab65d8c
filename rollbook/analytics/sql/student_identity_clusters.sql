WITH RECURSIVE
sightings AS (
    SELECT DISTINCT
        student_id,
        class_id,
        translate(
            regexp_replace(trim(student_name, ' '), ' +', ' ', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM student_feed
    WHERE student_id IS NOT NULL AND name <> ''
),
links AS (
    SELECT DISTINCT one.student_id, other.student_id AS partner
    FROM sightings AS one
    JOIN sightings AS other USING (name, class_id)
),
reached AS (
    FROM links
    UNION
    SELECT reached.student_id, links.partner
    FROM reached
    JOIN links ON links.student_id = reached.partner
)
SELECT student_id, min(partner) AS person_id, count(*) AS cluster_size
FROM reached
GROUP BY ALL
HAVING cluster_size > 1
