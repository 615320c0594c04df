-- uses: quality_report
SELECT
    table_name AS model_name,
    rows_checked AS row_count,
    count(*) AS checks_run,
    count(*) FILTER (NOT passed) AS checks_failed
FROM quality_report
GROUP BY ALL
UNION ALL
SELECT 'region_aliases', count(*), 0, 0 FROM region_aliases
