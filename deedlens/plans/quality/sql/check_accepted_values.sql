SELECT column_name, bad_value, count(*) AS failing_rows, count(DISTINCT source_file) AS file_count
FROM (
    SELECT 'property_classification', property_classification, source_file
    FROM warehouse_deeds
    WHERE property_classification NOT IN ('سكني', 'تجاري', 'زراعي', 'صناعي')
    UNION ALL
    SELECT 'quarter', quarter::VARCHAR, source_file
    FROM warehouse_deeds
    WHERE quarter NOT BETWEEN 1 AND 4
    UNION ALL
    SELECT 'region_en', region_en, source_file
    FROM warehouse_deeds
    ANTI JOIN region_aliases ON canonical_en = region_en
) AS offenders (column_name, bad_value, source_file)
GROUP BY ALL
