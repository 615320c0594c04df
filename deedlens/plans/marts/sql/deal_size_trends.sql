-- uses: staged_sales
SELECT
    * EXCLUDE (prices, areas, unit_prices),
    len(prices) AS transaction_count,
    round(list_median(prices)) AS median_price,
    round(10 * list_median(areas)) / 10 AS median_area,
    round(list_median(unit_prices)) AS median_price_per_m2,
    round(list_avg(prices)) AS avg_price,
    round(10 * list_avg(areas)) / 10 AS avg_area,
    round(list_sum(prices)) AS total_value
FROM (
    SELECT
        year_quarter, year, quarter, region_en, region_ar, classification_ar, classification_en,
        list(price) AS prices, list(area) AS areas, list(price_per_m2) AS unit_prices
    FROM staged_sales
    WHERE classification_en <> 'Other'
    GROUP BY ALL
)
