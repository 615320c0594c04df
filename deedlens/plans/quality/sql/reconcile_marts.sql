-- uses: seasonal_patterns, deal_size_trends
SELECT
    source.year,
    source_rows,
    source_rows - coalesce(staged_rows, 0) AS dropped_rows,
    coalesce(seasonal.sales, 0) AS seasonal_rows,
    coalesce(deal_size.sales, 0) AS deal_size_rows,
    coalesce(other_rows, 0) AS other_class_rows,
    coalesce(seasonal.worth, 0) AS seasonal_value,
    coalesce(deal_size.worth, 0) AS deal_size_value,
    coalesce(other_value, 0) AS other_class_value,
    source_rows = dropped_rows + seasonal_rows
        AND seasonal_rows = deal_size_rows + other_class_rows AS balanced
FROM (SELECT year, count(*) AS source_rows FROM warehouse_deeds GROUP BY year) AS source
LEFT JOIN (
    SELECT
        year,
        count(*) AS staged_rows,
        count(*) FILTER (classification_en = 'Other') AS other_rows,
        fsum(price) FILTER (classification_en = 'Other') AS other_value
    FROM staged_sales GROUP BY year
) USING (year)
LEFT JOIN (
    SELECT year, sum(transaction_count)::BIGINT AS sales, sum(total_value) AS worth
    FROM seasonal_patterns GROUP BY year
) AS seasonal USING (year)
LEFT JOIN (
    SELECT year, sum(transaction_count)::BIGINT AS sales, sum(total_value) AS worth
    FROM deal_size_trends GROUP BY year
) AS deal_size USING (year)
