-- uses: parsed_records
SELECT DISTINCT ON (transaction_ref)
    transaction_ref,
    region_ar, region_en, city, district, date_gregorian, year, quarter, year_quarter,
    property_classification, property_type, property_count, area, price, source_file
FROM parsed_records
WHERE is_sale AND transaction_ref IS NOT NULL
ORDER BY source_file DESC, layout = 'standard' DESC, row_id DESC
