-- uses: clean_sales
SELECT * FROM warehouse_deeds ANTI JOIN extract_records USING (source_file)
UNION ALL
SELECT * FROM clean_sales
