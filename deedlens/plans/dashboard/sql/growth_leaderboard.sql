-- uses: selected_regions, emerging_cities
SELECT
    selection_id,
    row_number() OVER (PARTITION BY selection_id ORDER BY growth_rank)::INT AS list_position,
    growth_rank,
    city,
    if(lang = 'ar', city, coalesce(city_en, city)) AS city_display,
    if(lang = 'ar', region_ar, region_en) AS region_label,
    100 * transaction_cagr AS cagr_pct
FROM selected_regions
JOIN emerging_cities USING (region_en)
LEFT JOIN city_names USING (city)
QUALIFY list_position <= greatest(5, least(30, coalesce(top_n, 15)))
