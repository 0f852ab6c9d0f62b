SELECT regexp_replace(uri, '[^/#_:=]*$', '') AS namespace, count(*) AS skipped_rows,
    count(DISTINCT uri) AS distinct_uris, count(DISTINCT source_name) AS n_sources,
    min(uri) AS example_uri
FROM {{parsed}}
WHERE object_id IS NULL
GROUP BY namespace
