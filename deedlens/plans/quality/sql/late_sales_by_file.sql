SELECT
    source_file,
    (file_year * 100 + file_part)::INT AS file_quarter,
    (sale_year * 100 + sale_part)::INT AS sale_quarter,
    (4 * (file_year - sale_year) + file_part - sale_part)::INT AS lag_quarters,
    row_count,
    row_count / sum(row_count) OVER (PARTITION BY source_file) AS file_share
FROM (
    SELECT
        source_file,
        try_cast(regexp_extract(source_file, '(\d{4})-Q([1-4])', 1) AS INT) AS file_year,
        try_cast(regexp_extract(source_file, '(\d{4})-Q([1-4])', 2) AS INT) AS file_part,
        year(date_gregorian) AS sale_year,
        quarter(date_gregorian) AS sale_part,
        count(*) AS row_count
    FROM warehouse_deeds
    GROUP BY ALL
)
