-- uses: seasonal_patterns
-- Each selection with the English name of every region that it selects.
WITH listed AS (
    SELECT
        selection_id,
        coalesce(
            (SELECT max(region_en) FROM seasonal_patterns WHERE lang = 'ar' AND region_ar = name),
            name
        ) AS region_en
    FROM (SELECT selection_id, lang, unnest(region_list) AS name FROM report_selections)
    UNION
    SELECT selection_id, unnest((SELECT list(DISTINCT region_en) FROM seasonal_patterns))
    FROM report_selections
    WHERE region_list IS NULL
)
SELECT *
FROM report_selections
JOIN listed USING (selection_id)
WHERE region_en IN (SELECT region_en FROM seasonal_patterns)
