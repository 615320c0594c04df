-- uses: staged_sales
WITH factors AS (
    SELECT
        region_en, year, classification_en,
        fsum(price) AS worth,
        sum(count(*)) OVER (PARTITION BY region_en, year) AS sales,
        count(*) / sales AS share,
        favg(area) AS mean_area,
        fsum(price) / fsum(area) AS unit_price
    FROM staged_sales
    GROUP BY region_en, year, classification_en
),
compared AS (
    SELECT
        region_en, year, old, new,
        if(new.worth = old.worth, new.worth, (new.worth - old.worth) / ln(new.worth / old.worth))
            AS weight
    FROM factors AS new
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM factors) AS old
        USING (region_en, year, classification_en)
)
SELECT
    region_en,
    year,
    sum(old.worth) AS previous_value,
    sum(new.worth) AS total_value,
    total_value / previous_value - 1 AS value_change,
    coalesce(sum(weight * ln(new.sales / old.sales)), 0) / previous_value AS sales_effect,
    sum(coalesce(weight * ln(new.share / old.share), new.worth, -old.worth)) / previous_value
        AS mix_effect,
    coalesce(sum(weight * ln(new.mean_area / old.mean_area)), 0) / previous_value AS area_effect,
    coalesce(sum(weight * ln(new.unit_price / old.unit_price)), 0) / previous_value
        AS unit_price_effect
FROM compared
GROUP BY region_en, year
HAVING previous_value IS NOT NULL AND total_value IS NOT NULL
