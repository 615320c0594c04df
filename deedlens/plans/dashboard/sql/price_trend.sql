-- uses: combined_regions
SELECT * EXCLUDE (classification_en, median_area) FROM combined_regions
