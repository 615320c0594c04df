-- uses: alias_lookup
WITH renamed AS (
    SELECT region_ar, region_en, coalesce(canonical_ar, region_ar) AS new_ar
    FROM warehouse_deeds
    LEFT JOIN alias_lookup
        ON region_en = 'Unknown'
        AND variant = regexp_replace(region_ar, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
),
labelled AS (
    SELECT
        *,
        coalesce(
            (
                SELECT canonical_en FROM alias_lines
                WHERE region_en = 'Unknown' AND canonical_ar = new_ar
                ORDER BY alias_id DESC LIMIT 1
            ),
            region_en
        ) AS new_en
    FROM renamed
)
SELECT
    new_ar AS region_ar,
    new_en AS region_en,
    count(*) AS row_count,
    count(*) FILTER (new_ar IS DISTINCT FROM region_ar OR new_en <> region_en) AS relabelled_rows
FROM labelled
GROUP BY new_ar, new_en
