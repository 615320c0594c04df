-- uses: staged_sales
SELECT
    region_en, year, quarter,
    count(*) AS reported_sales,
    count(*) FILTER (report = 1) AS distinct_sales,
    fsum(price) AS reported_value,
    fsum(price) FILTER (report = 1) AS distinct_value,
    reported_sales / distinct_sales - 1 AS inflation
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY
                region_en, year, quarter,
                region_ar, city, district, date_gregorian, property_classification, area, price
        ) AS report
    FROM staged_sales
)
GROUP BY region_en, year, quarter
