-- The trait annotations with trimmed cells; null is empty.
SELECT source_name, coalesce(trim(COLUMNS(* EXCLUDE (source_name)), {{white_space}}), '')
FROM trait_annotations
