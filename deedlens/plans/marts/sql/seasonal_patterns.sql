-- uses: staged_sales
SELECT *, total_value / transaction_count AS avg_deal_value
FROM (
    SELECT
        year, quarter, region_en, region_ar,
        count(*) AS transaction_count,
        fsum(price) AS total_value,
        median(COLUMNS(['price', 'price_per_m2'])) AS "median_\0"
    FROM staged_sales
    GROUP BY year, quarter, region_en, region_ar
)
