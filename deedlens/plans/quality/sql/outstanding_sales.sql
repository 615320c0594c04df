-- uses: staged_sales
WITH all_reports AS (
    SELECT
        region_en,
        (year(date_gregorian) * 100 + quarter(date_gregorian))::INT AS year_quarter,
        year(date_gregorian) * 4 + quarter(date_gregorian) AS sold,
        min(
            regexp_extract(source_file, '(\d{4})-Q([1-4])', 1)::INT * 4
            + regexp_extract(source_file, '(\d{4})-Q([1-4])', 2)::INT
        ) AS reported
    FROM staged_sales
    WHERE date_gregorian IS NOT NULL AND regexp_matches(source_file, '\d{4}-Q[1-4]')
    GROUP BY
        region_en, region_ar, city, district, date_gregorian, property_classification, area, price
),
deliveries AS (
    SELECT reported, count(*) AS sales, count(*) FILTER (sold = reported) AS own
    FROM all_reports GROUP BY reported
),
first_reports AS (
    SELECT * FROM all_reports WHERE reported <= (
        SELECT coalesce(
            max(reported) FILTER (own >= greatest(0.5 * sales, 0.05 * usual)), max(reported))
        FROM (SELECT *, median(sales) OVER () AS usual FROM deliveries)
    )
),
quarters AS (
    SELECT
        region_en,
        year_quarter,
        (SELECT max(reported) FROM first_reports) - sold AS age,
        count(*) AS reported_sales,
        count(*) FILTER (reported <= sold) AS on_time_sales
    FROM first_reports
    GROUP BY region_en, year_quarter, sold
),
rates AS (
    SELECT region_en, delay, sales / nullif(sum(on_time_sales), 0) AS rate
    FROM (
        SELECT region_en, reported - sold AS delay, count(*) AS sales
        FROM first_reports WHERE reported > sold GROUP BY ALL
    )
    JOIN quarters USING (region_en)
    WHERE age >= delay
    GROUP BY region_en, delay, sales
)
SELECT
    * EXCLUDE age,
    on_time_sales * (
        SELECT coalesce(sum(rate), 0) FROM rates
        WHERE rates.region_en = quarters.region_en AND delay > age
    ) AS outstanding_sales
FROM quarters
