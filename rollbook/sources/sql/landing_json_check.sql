SELECT
    file_id,
    envelope,
    problem IS NULL AS accepted,
    problem,
    if(problem = 'missing_columns', array_to_string(list_sort(missing), ','), '')
        AS missing_columns,
    if(accepted, len(records), 0) AS record_count
FROM {{json_documents}}
