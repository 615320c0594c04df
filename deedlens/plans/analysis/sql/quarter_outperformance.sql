-- uses: staged_sales
WITH quarters AS (
    SELECT
        region_en, year(date_gregorian) AS year, quarter(date_gregorian) AS quarter, count(*) AS n
    FROM staged_sales
    WHERE date_gregorian IS NOT NULL
    GROUP BY 1, 2, 3
),
complete_years AS (
    SELECT region_en, year, sum(n) AS total, max(n) AS best
    FROM quarters
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT
    region_en,
    quarter::INT AS quarter,
    count(*) AS years_compared,
    count(*) FILTER (4 * n > total) AS years_above,
    count(*) FILTER (n = best) AS years_best,
    avg(4 * n / total) AS seasonal_index
FROM quarters
JOIN complete_years USING (region_en, year)
GROUP BY 1, 2
