-- uses: headline_kpis
WITH kpis AS (
    SELECT COLUMNS(*)::DOUBLE
    FROM (
        SELECT * REPLACE (
            (SELECT count(DISTINCT city) FROM emerging_cities WHERE city <> '') AS city_count
        )
        FROM headline_kpis
    )
),
trends AS (
    SELECT
        year || '-Q' || quarter AS period,
        classification_en,
        median(median_price) AS price,
        median(median_area) AS area
    FROM deal_size_trends
    WHERE quarter IS NOT NULL
    GROUP BY ALL
)
SELECT 'kpi' AS tile, 'all' AS row_label, column_label, figure
FROM kpis UNPIVOT (figure FOR column_label IN (COLUMNS(*)))
UNION ALL
SELECT
    'heatmap', region_en, 'Q' || shown, coalesce(avg(transaction_count) FILTER (quarter = shown), 0)
FROM (SELECT *, unnest([1, 2, 3, 4]) AS shown FROM seasonal_patterns)
GROUP BY region_en, shown
UNION ALL
SELECT
    'leaderboard', growth_rank::VARCHAR, if(city = '', NULL, coalesce(city_en, city)),
    100 * transaction_cagr
FROM emerging_cities
LEFT JOIN city_names USING (city)
WHERE growth_rank <= 15
UNION ALL
SELECT tile, period, classification_en, figure
FROM trends UNPIVOT (figure FOR tile IN (price, area))
