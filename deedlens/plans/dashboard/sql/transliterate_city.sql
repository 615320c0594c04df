-- uses: staged_sales
SELECT
    city,
    coalesce(city_en, city) AS city_display,
    city_en IS NOT NULL AS has_latin_name,
    count(*) AS transaction_count
FROM staged_sales
LEFT JOIN city_names USING (city)
WHERE city IS NOT NULL
GROUP BY ALL
