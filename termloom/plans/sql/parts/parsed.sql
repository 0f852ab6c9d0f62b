-- One row per label and URI, with a null object_id where the URI does not resolve.
SELECT record_id, source_name, coalesce(label, property_value) AS subject_label,
    property_type AS subject_category, uri, study, bioentity, annotator AS author_label,
    mapping_date, submitted_at, expansion, prefix, local_id, object_id
FROM (SELECT *, trim(unnest(string_split(semantic_tag, '|')), {{white_space}}) AS uri
    FROM {{dated}})
LEFT JOIN {{decoded}} ON raw_label = property_value
LEFT JOIN {{uris}} USING (uri)
WHERE property_value <> '' AND uri <> ''
