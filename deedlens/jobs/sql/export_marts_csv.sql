-- uses: seasonal_patterns, emerging_cities, deal_size_trends
SELECT
    mart_name,
    line_no,
    nullif(region_en, '') AS region_en,
    nullif(region_ar, '') AS region_ar,
    nullif(city, '') AS city,
    coalesce(year, latest_year) AS year,
    quarter,
    classification_ar,
    coalesce(transaction_count, latest_transactions) AS transaction_count,
    coalesce(total_value, latest_value) AS total_value,
    coalesce(median_price, latest_median_price) AS median_price
FROM (
    SELECT
        *,
        'seasonal_patterns' AS mart_name,
        row_number() OVER (ORDER BY region_en, year, quarter, region_ar) AS line_no
    FROM seasonal_patterns
    UNION ALL BY NAME
    SELECT *, 'emerging_cities' AS mart_name, growth_rank AS line_no FROM emerging_cities
    UNION ALL BY NAME
    SELECT
        *,
        'deal_size_trends' AS mart_name,
        row_number() OVER (
            ORDER BY year_quarter, classification_ar, region_en, region_ar, year, quarter
        ) AS line_no
    FROM deal_size_trends
)
