-- uses: selected_regions
SELECT
    selection_id,
    region_en,
    sum(if(year_list IS NULL OR year IN year_list, transaction_count, 0))::BIGINT
        AS transaction_count
FROM selected_regions
JOIN seasonal_patterns USING (region_en)
GROUP BY ALL
