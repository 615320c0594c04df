WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS sales
    FROM (
        SELECT DISTINCT
            source_file,
            (region_ar, city, district, date_gregorian, property_classification, area, price)
                AS sale
        FROM warehouse_deeds
    )
)
SELECT
    a.source_file AS file_a,
    b.source_file AS file_b,
    count(*) AS shared_sales,
    a.sales AS sales_a,
    b.sales AS sales_b,
    count(*) / least(a.sales, b.sales) AS overlap_share
FROM holdings AS a
JOIN holdings AS b ON a.sale IS NOT DISTINCT FROM b.sale AND a.source_file < b.source_file
GROUP BY a.source_file, b.source_file, a.sales, b.sales
