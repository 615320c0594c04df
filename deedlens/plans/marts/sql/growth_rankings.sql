-- uses: staged_sales
-- All growth rankings: of districts, and of cities (null district) at the end of each year.
WITH contenders AS (
    SELECT * REPLACE (NULL AS district)
    FROM staged_sales
    JOIN (SELECT DISTINCT year AS as_of_year FROM staged_sales) ON year <= as_of_year
    UNION ALL BY NAME
    SELECT * FROM staged_sales WHERE district <> ''
),
ends AS (
    SELECT
        as_of_year, district, city, region_en, region_ar, base_year, latest_year,
        latest_year - base_year AS year_span,
        count(*) FILTER (year = base_year) AS base_transactions,
        count(*) FILTER (year = latest_year) AS latest_transactions,
        fsum(price) FILTER (year = base_year) AS base_value,
        fsum(price) FILTER (year = latest_year) AS latest_value,
        median(price) FILTER (year = latest_year) AS latest_median_price,
        median(price_per_m2) FILTER (year = latest_year) AS latest_median_price_per_m2,
        (latest_transactions / base_transactions) ^ (1 / year_span) - 1 AS rate
    FROM (
        SELECT *, min(year) OVER place AS base_year, max(year) OVER place AS latest_year
        FROM contenders
        WHERE city IS NOT NULL
        WINDOW place AS (PARTITION BY as_of_year, district, city, region_en, region_ar)
    )
    GROUP BY as_of_year, district, city, region_en, region_ar, base_year, latest_year
)
SELECT
    * EXCLUDE rate,
    round(rate, 4) AS transaction_cagr,
    round((latest_value / base_value) ^ (1 / year_span) - 1, 4) AS value_cagr,
    row_number() OVER (
        PARTITION BY as_of_year ORDER BY round(rate, 10) DESC, region_en, city, region_ar, district
    ) AS growth_rank
FROM ends
WHERE year_span >= 2 AND base_transactions >= 10
