-- uses: parsed_records
SELECT layout, row_id, price, area, property_count FROM parsed_records
