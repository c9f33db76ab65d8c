SELECT
    assessment_id,
    student_id,
    score,
    max_score,
    source_file,
    (score > max_score) IS TRUE AS above_max,
    (score < 0) IS TRUE AS below_zero,
    (max_score <= 0) IS TRUE AS bad_max
FROM assessment_feed
WHERE above_max OR below_zero OR bad_max
