-- uses: staged_sales
SELECT
    year, region_en, classification_en,
    count(*) AS transaction_count,
    quantile_cont(price, 0.1) AS p10,
    quantile_cont(price, 0.25) AS p25,
    quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.75) AS p75,
    quantile_cont(price, 0.9) AS p90,
    list_sum(list(price ORDER BY price DESC)[:(count(*) + 9) // 10]) / fsum(price)
        AS top_tenth_value_share
FROM staged_sales
GROUP BY ALL
