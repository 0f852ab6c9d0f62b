-- Each record without a tag once, with its label in the form of published labels.
SELECT DISTINCT record_id, source_name, study,
    lower(trim(coalesce(decoded.label, property_value), {{white_space}})) AS label
FROM {{cells}} LEFT JOIN {{decoded}} decoded ON raw_label = property_value
WHERE semantic_tag = '' AND trim(coalesce(decoded.label, property_value), {{white_space}}) <> ''
