-- The known date formats, each with its pattern and the order of year, month and day in it.
SELECT rank, date_format, '^' || day || '[\s\v\x85\p{Z}]+(?:2[0-3]|[01]?\d)' || rest || '$'
    AS pattern, ymd
FROM (VALUES
    (1, '%Y-%m-%d %H:%M:%S', '(\d{4})-(\d\d?)-(\d\d?)', ':[0-5]?\d:[0-5]?\d', '\1-\2-\3'),
    (2, '%d/%m/%y %H:%M', '(\d\d?)/(\d\d?)/(\d\d)', ':[0-5]?\d', '\3-\2-\1'),
    (3, '%d/%m/%Y %H:%M', '(\d\d?)/(\d\d?)/(\d{4})', ':[0-5]?\d', '\3-\2-\1')
) formats(rank, date_format, day, rest, ymd)
