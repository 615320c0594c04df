-- uses: parsed_records
SELECT
    region_ar, region_en, city, district, date_gregorian, year, quarter, year_quarter,
    property_classification, property_type, property_count, area, price, source_file
FROM parsed_records
WHERE is_sale
