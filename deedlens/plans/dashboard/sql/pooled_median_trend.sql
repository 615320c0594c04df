-- uses: combined_regions
SELECT pooled.*, median_price AS tile_median_price, median_area AS tile_median_area
FROM (
    SELECT
        selection_id, year, quarter, classification_en,
        count(*) AS transaction_count,
        median(price) AS pooled_median_price,
        median(area) AS pooled_median_area
    FROM selected_regions
    JOIN staged_sales USING (region_en)
    WHERE classification_en <> 'Other' AND quarter IS NOT NULL
    GROUP BY ALL
) AS pooled
LEFT JOIN combined_regions USING (selection_id, year, quarter, classification_en)
