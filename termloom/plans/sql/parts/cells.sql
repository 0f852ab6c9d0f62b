-- The annotations with trimmed cells; null is empty.
SELECT record_id, source_name, submitted_at,
    coalesce(trim(COLUMNS(* EXCLUDE (record_id, source_name, submitted_at)), {{white_space}}), '')
FROM annotations
