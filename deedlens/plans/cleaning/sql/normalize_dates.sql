-- uses: parsed_records
SELECT layout, row_id, date_gregorian, year, quarter, year_quarter FROM parsed_records
