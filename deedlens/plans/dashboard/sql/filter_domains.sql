-- uses: seasonal_patterns
SELECT
    'region' AS filter_name,
    row_number() OVER (ORDER BY region_en, region_ar)::INT AS list_position,
    region_en AS option_value,
    region_ar AS option_ar
FROM (SELECT DISTINCT region_en, region_ar FROM seasonal_patterns)
UNION ALL
SELECT 'year', row_number() OVER (ORDER BY year)::INT, year::VARCHAR, NULL
FROM (SELECT DISTINCT year FROM seasonal_patterns)
