-- uses: parsed_records
SELECT
    row_id,
    source_file,
    price / area AS computed_unit_price,
    supplied_unit_price,
    if(supplied_unit_price IS NULL, 'missing', 'mismatch') AS finding
FROM parsed_records
WHERE layout = 'alternate'
    AND is_sale
    AND (abs(supplied_unit_price - price / area) > greatest(0.01, 0.01 * (price / area)))
        IS NOT FALSE
