SELECT uri, prefix, local_id, object_id, count(*) AS occurrences
FROM (SELECT trim(unnest(string_split(semantic_tag, '|')), {{white_space}}) AS uri FROM annotations)
LEFT JOIN {{uris}} USING (uri)
WHERE uri <> ''
GROUP BY ALL
