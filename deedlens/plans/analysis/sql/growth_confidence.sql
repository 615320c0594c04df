-- uses: emerging_cities
SELECT
    city, region_en, region_ar, base_transactions, latest_transactions, transaction_cagr,
    (ratio / spread) ^ (1 / year_span) - 1 AS cagr_low,
    (ratio * spread) ^ (1 / year_span) - 1 AS cagr_high,
    CASE WHEN cagr_low > 0 THEN 'growing' WHEN cagr_high < 0 THEN 'shrinking' ELSE 'unclear' END
        AS verdict
FROM (
    SELECT
        *,
        latest_transactions / base_transactions AS ratio,
        exp(1.959964 * sqrt(1 / base_transactions + 1 / latest_transactions)) AS spread
    FROM emerging_cities
)
