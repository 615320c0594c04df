-- uses: staged_sales
SELECT
    *,
    CASE WHEN geo_level <> 'nation' THEN total_value / sum(total_value) OVER (
        PARTITION BY
            year,
            geo_level,
            if(geo_level <> 'region', region_en, NULL),
            if(geo_level = 'district', city, NULL)
    ) END AS value_share
FROM (
    SELECT
        year,
        CASE grouping(region_en, city, district)
            WHEN 7 THEN 'nation' WHEN 3 THEN 'region' WHEN 1 THEN 'city' ELSE 'district'
        END AS geo_level,
        region_en, city, district,
        count(*) AS transaction_count,
        fsum(price) AS total_value,
        median(price_per_m2) AS median_price_per_m2
    FROM staged_sales
    GROUP BY year, ROLLUP (region_en, city, district)
)
