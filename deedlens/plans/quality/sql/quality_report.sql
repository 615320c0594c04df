-- uses: seasonal_patterns, emerging_cities, deal_size_trends
WITH results (table_name, rows_checked, checks) AS (
    SELECT 'staged_sales', count(*), [
        ('region_en', 'not_null', count(*) - count(region_en)),
        ('price', 'not_null', count(*) - count(price)),
        ('area', 'not_null', count(*) - count(area)),
        ('year', 'not_null', count(*) - count(year)),
        ('classification_en', 'not_null', count(*) - count(classification_en)),
        ('classification_en', 'accepted_values', count(*) FILTER (
            classification_en
                NOT IN ('Residential', 'Commercial', 'Agricultural', 'Industrial', 'Other')
        ))
    ] FROM staged_sales
    UNION ALL
    SELECT 'seasonal_patterns', count(*), [
        ('quarter', 'not_null', count(*) - count(quarter)),
        ('region_en', 'not_null', count(*) - count(region_en)),
        ('quarter', 'accepted_values', count(*) FILTER (quarter NOT BETWEEN 1 AND 4))
    ] FROM seasonal_patterns
    UNION ALL
    SELECT 'emerging_cities', count(*), [
        ('city', 'not_null', count(*) - count(city)),
        ('transaction_cagr', 'not_null', count(*) - count(transaction_cagr))
    ] FROM emerging_cities
    UNION ALL
    SELECT 'deal_size_trends', count(*), [
        ('year_quarter', 'not_null', count(*) - count(year_quarter)),
        ('classification_en', 'not_null', count(*) - count(classification_en))
    ] FROM deal_size_trends
)
SELECT
    table_name,
    result[1] AS column_name,
    result[2] AS check_name,
    rows_checked,
    result[3] AS failing_rows,
    result[3] = 0 AS passed
FROM (SELECT *, unnest(checks) AS result FROM results)
