WITH hashed AS (
    SELECT source_name, unnest([1, 7, 16, 32, 100]) AS shard_count,
        list_reverse(regexp_extract_all(sha1(subject_label || chr(9) || object_id)[:16], '..'))
            AS bytes,
        7 + strlen(concat(subject_label, subject_category, predicate_id, object_id,
            mapping_justification, author_label, mapping_date)) AS size
    FROM {{mappings}}
), shards AS (
    SELECT source_name, shard_count, count(*) AS n_rows, sum(size) AS n_bytes
    FROM hashed
    GROUP BY source_name, shard_count, ('0x' || array_to_string(bytes, ''))::UBIGINT % shard_count
)
SELECT source_name, shard_count, count(*) AS n_files, min(n_rows) AS min_rows,
    max(n_rows) AS max_rows,
    max(n_bytes)::BIGINT AS max_bytes, sum(n_bytes)::BIGINT AS total_bytes
FROM shards
GROUP BY source_name, shard_count
