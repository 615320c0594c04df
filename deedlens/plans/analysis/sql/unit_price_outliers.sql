-- uses: staged_sales
SELECT
    region_en, city, classification_en, year,
    date_gregorian, area, price, source_file, price_per_m2,
    exp(q1 - 1.5 * (q3 - q1)) AS lower_fence,
    exp(q3 + 1.5 * (q3 - q1)) AS upper_fence,
    if(level < q1, 'low', 'high') AS side
FROM (
    SELECT
        *,
        ln(price) - ln(area) AS level,
        count(*) OVER peers AS sales,
        quantile_cont(level, 0.25) OVER peers AS q1,
        quantile_cont(level, 0.75) OVER peers AS q3
    FROM staged_sales
    WINDOW peers AS (PARTITION BY region_en, city, classification_en, year)
)
WHERE sales >= 20 AND greatest(q1 - level, level - q3) > 1.5 * (q3 - q1) + 1e-12
