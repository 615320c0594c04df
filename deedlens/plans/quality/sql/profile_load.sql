SELECT
    count(*) AS row_count,
    count(DISTINCT region_en) AS region_count,
    count(DISTINCT city) AS city_count,
    min(year) AS first_year,
    max(year) AS last_year
FROM warehouse_deeds
