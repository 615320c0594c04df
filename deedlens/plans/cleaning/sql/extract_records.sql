-- Both extract tables as one, with the place columns that each layout has.
SELECT *, 'standard' AS layout, true AS has_city_district, false AS has_district
FROM standard_extracts
UNION ALL BY NAME
SELECT *, 'alternate' AS layout, false AS has_city_district, true AS has_district
FROM alternate_extracts
