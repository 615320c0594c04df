-- uses: growth_rankings
SELECT * EXCLUDE (as_of_year, district)
FROM growth_rankings
WHERE as_of_year = (SELECT max(year) FROM staged_sales)
