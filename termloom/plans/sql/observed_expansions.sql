SELECT source_name, prefix, min(expansion) AS expansion, count(DISTINCT expansion) AS n_expansions,
    count(*) AS n_rows
FROM {{parsed}}
WHERE object_id IS NOT NULL
GROUP BY source_name, prefix
