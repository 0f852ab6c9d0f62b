WITH ids AS (
    SELECT object_id, regexp_matches(object_id, '(?s)^[^:]+:.') AS is_curie, count(*) AS n_rows
    FROM published_mappings
    GROUP BY object_id
)
SELECT object_id,
    coalesce(nullif(preferred_prefix, ''), prefix) || substr(object_id,
        strpos(object_id, ':')) AS standard_id,
    CASE WHEN NOT is_curie THEN 'malformed' WHEN prefix IS NULL THEN 'unknown'
        WHEN standard_id = object_id THEN 'ok' ELSE 'respelled' END AS status,
    n_rows
FROM ids LEFT JOIN curie_prefixes
    ON prefix = if(is_curie, lower(split_part(object_id, ':', 1)), NULL)
