-- uses: combined_regions
SELECT * EXCLUDE (classification_en, total_value, median_price) FROM combined_regions
