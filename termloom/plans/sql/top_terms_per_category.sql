SELECT category,
    row_number() OVER (
        PARTITION BY category ORDER BY n_studies DESC, n_records DESC, object_id)::INTEGER AS place,
    object_id, n_studies, n_records
FROM (
    SELECT lower(subject_category) AS category, object_id,
        count(DISTINCT (source_name, study)) FILTER (study <> '') AS n_studies,
        count(DISTINCT record_id) AS n_records
    FROM {{parsed}}
    WHERE object_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
