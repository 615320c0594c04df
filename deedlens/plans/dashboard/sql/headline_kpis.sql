-- uses: seasonal_patterns, emerging_cities, deal_size_trends
SELECT
    coalesce(sum(transaction_count), 0)::BIGINT AS total_transactions,
    (SELECT coalesce(sum(total_value), 0) / 1e9 FROM deal_size_trends) AS total_value_billions,
    count(DISTINCT region_en) AS region_count,
    (SELECT count(DISTINCT city) FROM emerging_cities) AS city_count
FROM seasonal_patterns
