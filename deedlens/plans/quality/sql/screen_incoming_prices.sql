-- uses: parsed_records, staged_sales
WITH benchmarks AS (
    SELECT region_en, city, property_classification, year_quarter, median(price_per_m2) AS usual
    FROM staged_sales
    WHERE year_quarter IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    row_id, region_en, city, property_classification, sale.year_quarter,
    price / area AS price_per_m2,
    max(benchmarks.year_quarter) AS benchmark_quarter,
    arg_max(usual, benchmarks.year_quarter) AS benchmark_price_per_m2,
    price / area / benchmark_price_per_m2 AS price_ratio
FROM parsed_records AS sale
JOIN benchmarks USING (region_en, city, property_classification)
WHERE layout = 'standard' AND is_sale AND benchmarks.year_quarter < sale.year_quarter
GROUP BY row_id, region_en, city, property_classification, sale.year_quarter, price, area
HAVING price_ratio NOT BETWEEN 0.2 AND 5
