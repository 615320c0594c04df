-- The alias list with empty fields as null.
SELECT
    alias_id,
    nullif(canonical_ar, '') AS canonical_ar,
    nullif(canonical_en, '') AS canonical_en,
    nullif(variant, '') AS variant
FROM region_aliases
