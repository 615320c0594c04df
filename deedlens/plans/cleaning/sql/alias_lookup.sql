-- uses: alias_lines
SELECT
    variant,
    canonical_ar,
    (
        SELECT canonical_en FROM alias_lines AS line
        WHERE line.canonical_ar = spelling.canonical_ar ORDER BY alias_id DESC LIMIT 1
    ) AS canonical_en,
    line_count,
    conflicting
FROM (
    SELECT
        variant,
        last(canonical_ar ORDER BY alias_id) AS canonical_ar,
        count(*) AS line_count,
        count(DISTINCT canonical_ar) > 1 AS conflicting
    FROM alias_lines
    WHERE variant IS NOT NULL
    GROUP BY variant
) AS spelling
