-- uses: parsed_records
SELECT
    row_id, region_en, city, district, plat, parcel,
    date_gregorian AS sale_date,
    price,
    lag(date_gregorian) OVER history AS previous_date,
    lag(price) OVER history AS previous_price,
    (sale_date - previous_date)::INT AS days_held,
    price / previous_price AS price_ratio
FROM (
    SELECT DISTINCT ON (region_en, city, district, plat, parcel, date_gregorian) *
    FROM parsed_records
    WHERE layout = 'alternate' AND is_sale AND date_gregorian IS NOT NULL
        AND city <> '' AND district <> '' AND plat <> '' AND parcel <> ''
    ORDER BY row_id DESC
)
WINDOW history AS (PARTITION BY region_en, city, district, plat, parcel ORDER BY date_gregorian)
QUALIFY previous_date IS NOT NULL
