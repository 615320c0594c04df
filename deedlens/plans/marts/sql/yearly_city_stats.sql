-- uses: staged_sales
SELECT
    city, region_en, region_ar, year,
    count(*) AS annual_transactions,
    fsum(price) AS annual_value,
    median(COLUMNS(['price', 'price_per_m2'])) AS "median_\0"
FROM staged_sales
GROUP BY city, region_en, region_ar, year
