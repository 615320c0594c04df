-- uses: staged_sales
WITH counts AS (
    SELECT region_en, date_trunc('quarter', date_gregorian) AS period, count(*) AS sales
    FROM staged_sales
    WHERE date_gregorian IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        *,
        unnest((SELECT generate_series(min(period), max(period), INTERVAL 3 MONTH) FROM counts))
            AS period
    FROM (SELECT region_en, median(sales) AS typical_count FROM counts GROUP BY region_en)
)
SELECT
    region_en,
    (year(period) * 100 + quarter(period))::INT AS year_quarter,
    coalesce(sales, 0) AS transaction_count,
    typical_count,
    CASE
        WHEN sales IS NULL THEN 'missing'
        WHEN sales > 1.5 * typical_count THEN 'high'
        WHEN sales < typical_count / 2 THEN 'low'
        ELSE 'ok'
    END AS status
FROM calendar
LEFT JOIN counts USING (region_en, period)
