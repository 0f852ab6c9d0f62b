SELECT source_name, uri, object_id, expanded_uri, count(*) AS affected_rows
FROM (
    SELECT *, min(expansion) OVER (PARTITION BY source_name, prefix) || local_id AS expanded_uri
    FROM {{parsed}}
)
WHERE expanded_uri <> uri
GROUP BY ALL
