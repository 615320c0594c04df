-- uses: parsed_records
SELECT layout, row_id, city, district FROM parsed_records
