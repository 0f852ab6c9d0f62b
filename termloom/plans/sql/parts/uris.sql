-- Every tag piece that resolves, by its longest registered start that leaves a local id.
WITH pieces AS (
    SELECT DISTINCT trim(piece, {{white_space}}) AS uri,
        trim(piece, {{white_space}} || chr(28) || chr(29) || chr(30) || chr(31)) AS bare
    FROM (
        SELECT unnest(string_split(semantic_tag, '|')) AS piece FROM annotations
        UNION
        SELECT unnest(string_split(term_uri, '|')) FROM trait_annotations
    )
)
SELECT uri, uri_prefix AS expansion,
    coalesce(nullif(preferred_prefix, ''), uri_prefixes.prefix) AS prefix,
    substr(bare, width + 1) AS local_id,
    coalesce(nullif(preferred_prefix, ''), uri_prefixes.prefix) || ':' || local_id AS object_id
FROM (SELECT *, unnest(range(length(bare))) AS width FROM pieces)
JOIN uri_prefixes ON uri_prefix = left(bare, width)
LEFT JOIN curie_prefixes USING (prefix)
QUALIFY width = max(width) OVER (PARTITION BY uri)
