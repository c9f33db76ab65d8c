FROM {{fact_assessments after landing assessments}} AS results
ANTI JOIN assessment_feed USING (assessment_id)
