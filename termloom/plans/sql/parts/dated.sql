-- The trimmed annotations with the day that their source's format reads, if any.
SELECT cells.*, days.day, coalesce(days.day::VARCHAR, annotation_date) AS mapping_date
FROM {{cells}} cells
LEFT JOIN source_configs configs USING (source_name)
LEFT JOIN {{days}} days ON raw_date = annotation_date AND days.date_format = configs.date_format
