-- uses: emerging_cities, seasonal_patterns
WITH homes AS (
    SELECT region_en, year, median(price) AS price, median(area) AS area
    FROM staged_sales
    WHERE classification_en = 'Residential'
    GROUP BY ALL
)
SELECT
    growth_rank,
    city,
    coalesce(city_en, city) AS city_display,
    ranked.region_en,
    transaction_cagr,
    (
        SELECT quarter FROM seasonal_patterns AS season
        WHERE season.region_en = ranked.region_en AND quarter IS NOT NULL
        GROUP BY quarter ORDER BY avg(transaction_count), quarter LIMIT 1
    ) AS quietest_quarter,
    later.price / earlier.price AS price_ratio,
    later.area / earlier.area AS area_ratio
FROM emerging_cities AS ranked
LEFT JOIN city_names USING (city)
LEFT JOIN homes AS later
    ON later.region_en = ranked.region_en AND later.year = latest_year
LEFT JOIN homes AS earlier
    ON earlier.region_en = ranked.region_en AND earlier.year = latest_year - 1
WHERE transaction_cagr > 0 AND ranked.region_en <> 'Unknown'
