-- uses: staged_sales
SELECT
    region_en, city, sale_date, day_transactions,
    (sum(day_transactions) OVER recent)::BIGINT AS transactions_90d,
    sum(day_value) OVER recent AS value_90d,
    coalesce(sum(day_transactions) OVER year_before, 0)::BIGINT AS prior_transactions_90d,
    transactions_90d / nullif(prior_transactions_90d, 0) AS momentum
FROM (
    SELECT
        region_en, city, date_gregorian AS sale_date,
        count(*) AS day_transactions, fsum(price) AS day_value
    FROM staged_sales
    WHERE date_gregorian IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
WINDOW
    recent AS (
        PARTITION BY region_en, city ORDER BY sale_date
        RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW
    ),
    year_before AS (
        PARTITION BY region_en, city ORDER BY sale_date
        RANGE BETWEEN INTERVAL 454 DAY PRECEDING AND INTERVAL 365 DAY PRECEDING
    )
