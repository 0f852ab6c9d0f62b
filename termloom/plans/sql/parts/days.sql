-- The day that each distinct date names in each format that it matches.
SELECT raw_date, date_format,
    CASE WHEN contains(date_format, '%y') THEN try_strptime(reordered, '%y-%m-%d')
        ELSE try_strptime(reordered, '%Y-%m-%d') END::DATE AS day
FROM (
    SELECT *, regexp_replace(raw_date, pattern, ymd) AS reordered
    FROM (SELECT DISTINCT annotation_date AS raw_date FROM {{cells}})
    JOIN {{date_formats}} ON regexp_matches(raw_date, pattern)
)
WHERE NOT starts_with(reordered, '0000')
