-- uses: growth_rankings
SELECT
    * EXCLUDE as_of_year,
    row_number() OVER (PARTITION BY city, region_en, region_ar ORDER BY growth_rank) AS rank_in_city
FROM growth_rankings
WHERE as_of_year IS NULL
