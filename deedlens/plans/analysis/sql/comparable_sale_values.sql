-- uses: staged_sales
SELECT
    sale.region_en, sale.city, sale.district, sale.classification_en,
    sale.date_gregorian, sale.area, sale.price,
    count(other.price) AS comparable_count,
    if(comparable_count >= 3, sale.area * median(other.price_per_m2), NULL) AS estimated_price
FROM (SELECT *, row_number() OVER () AS serial FROM staged_sales) AS sale
LEFT JOIN staged_sales AS other
    ON other.region_en = sale.region_en
    AND nullif(other.city, '') = sale.city
    AND nullif(other.district, '') = sale.district
    AND other.classification_en = sale.classification_en
    AND other.date_gregorian < date_trunc('month', sale.date_gregorian)
    AND other.date_gregorian >= date_trunc('month', sale.date_gregorian) - INTERVAL 3 MONTH
GROUP BY serial, 1, 2, 3, 4, 5, 6, 7
