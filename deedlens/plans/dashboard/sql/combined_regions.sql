-- uses: selected_regions, deal_size_trends
-- The deal-size mart over each selection's regions, with medians of the regional medians.
SELECT
    selection_id, year, quarter,
    year || '-Q' || quarter AS period_label,
    if(lang = 'ar', classification_ar, classification_en) AS class_label,
    classification_en,
    sum(transaction_count)::BIGINT AS transaction_count,
    sum(total_value) AS total_value,
    median(median_price) AS median_price,
    median(median_area) AS median_area
FROM selected_regions
JOIN deal_size_trends USING (region_en)
WHERE quarter IS NOT NULL
GROUP BY ALL
