-- uses: parsed_records
SELECT layout, row_id, region_ar, region_en FROM parsed_records
