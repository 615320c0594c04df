-- uses: staged_sales, clean_sales
WITH shares AS (
    SELECT
        source_file, aspect, bin,
        count(*) AS sales,
        count(*) / sum(count(*)) OVER (PARTITION BY source_file, aspect) AS share
    FROM (
        SELECT
            source_file,
            unnest(['region', 'class', 'price', 'area']) AS aspect,
            unnest([
                region_en,
                CASE WHEN property_classification IN ('سكني', 'تجاري', 'زراعي', 'صناعي')
                    THEN property_classification ELSE 'Other' END,
                floor(ln(price))::INT::VARCHAR,
                floor(ln(area))::INT::VARCHAR
            ]) AS bin
        FROM (
            SELECT * FROM clean_sales WHERE year IS NOT NULL
            UNION ALL BY NAME
            SELECT * EXCLUDE source_file FROM staged_sales
        )
    )
    GROUP BY source_file, aspect, bin
)
SELECT
    file.source_file,
    aspect,
    sum(file.sales)::BIGINT AS file_sales,
    1 - sum(least(file.share, coalesce(usual.share, 0))) AS drift
FROM (FROM shares WHERE source_file IS NOT NULL) AS file
LEFT JOIN (FROM shares WHERE source_file IS NULL) AS usual USING (aspect, bin)
GROUP BY ALL
