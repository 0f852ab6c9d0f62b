SELECT source_name, subject_label, subject_category, 'skos:closeMatch' AS predicate_id, object_id,
    'semapv:ManualMappingCuration' AS mapping_justification,
    array_to_string(list_sort(list_distinct(list(nullif(author_label, '')))), ';') AS author_label,
    coalesce(min(nullif(mapping_date, '')), '') AS mapping_date
FROM {{parsed}}
WHERE object_id IS NOT NULL
GROUP BY source_name, subject_label, subject_category, object_id
