-- uses: staged_sales, parsed_records
WITH delivery AS (
    SELECT * FROM parsed_records WHERE layout = 'alternate' AND is_sale AND year IS NOT NULL
)
SELECT
    year, quarter, region_en, region_ar,
    count(*) AS transaction_count,
    fsum(price) AS total_value,
    median(price) AS median_price,
    median(price / area) AS median_price_per_m2,
    favg(price) AS avg_deal_value,
    EXISTS (FROM delivery WHERE delivery.year = sale.year AND delivery.quarter = sale.quarter)
        AS refreshed
FROM (FROM staged_sales UNION ALL BY NAME FROM delivery) AS sale
GROUP BY year, quarter, region_en, region_ar
