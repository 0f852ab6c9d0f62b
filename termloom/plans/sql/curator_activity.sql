WITH credits AS (
    SELECT *, count(DISTINCT curator) OVER (PARTITION BY subject_label, object_id) AS n_curators
    FROM (SELECT *, trim(unnest(string_split(author_label, ';')), {{white_space}}) AS curator
        FROM {{parsed}})
    WHERE object_id IS NOT NULL AND curator <> ''
)
SELECT curator, count(DISTINCT record_id) AS n_records, count(DISTINCT source_name) AS n_sources,
    count(DISTINCT (subject_label, object_id)) AS n_decisions,
    count(DISTINCT (subject_label, object_id)) FILTER (n_curators > 1) AS n_confirmed
FROM credits
GROUP BY curator
