WITH decoded AS {{decoded}}
SELECT DISTINCT source_name, coalesce(trait.label, reported_trait) AS subject_label,
    'skos:closeMatch' AS predicate_id, object_id, coalesce(term.label, term_label) AS object_label,
    'semapv:ManualMappingCuration' AS mapping_justification
FROM (SELECT *, trim(unnest(string_split(term_uri, '|')), {{white_space}}) AS uri
    FROM {{trait_cells}})
JOIN {{uris}} USING (uri)
LEFT JOIN decoded trait ON trait.raw_label = reported_trait
LEFT JOIN decoded term ON term.raw_label = term_label
WHERE reported_trait <> ''
