-- uses: staged_sales
SELECT
    city, region_en, region_ar, base_year, latest_year,
    latest_year - base_year AS year_span,
    count(DISTINCT year)::INT AS active_years,
    count(*) FILTER (year = base_year) AS base_transactions,
    count(*) FILTER (year = latest_year) AS latest_transactions,
    CASE
        WHEN city IS NULL THEN 'no_city'
        WHEN year_span < 2 THEN 'short_span'
        WHEN base_transactions < 10 THEN 'small_base'
        ELSE 'ranked'
    END AS status
FROM (
    SELECT *, min(year) OVER place AS base_year, max(year) OVER place AS latest_year
    FROM staged_sales
    WINDOW place AS (PARTITION BY city, region_en, region_ar)
)
GROUP BY city, region_en, region_ar, base_year, latest_year
