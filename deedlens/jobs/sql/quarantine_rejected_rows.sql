-- uses: parsed_records
SELECT
    layout, row_id, source_file,
    CASE
        WHEN raw.price IS NULL THEN 'price_missing'
        WHEN price IS NULL THEN 'price_unparsable'
        WHEN price <= 0 THEN 'price_not_positive'
        WHEN raw.area IS NULL THEN 'area_missing'
        WHEN area IS NULL THEN 'area_unparsable'
        WHEN area <= 0 THEN 'area_not_positive'
        ELSE 'undated'
    END AS reason,
    raw.price AS raw_price,
    raw.area AS raw_area,
    raw.date_gregorian AS raw_date
FROM parsed_records
WHERE NOT is_sale OR date_gregorian IS NULL
