-- uses: selected_regions
SELECT *, trunc(COLUMNS('^q\d$'))::BIGINT AS "\0_shown"
FROM (
    SELECT
        selection_id,
        if(lang = 'ar', region_ar, region_en) AS region_label,
        coalesce(avg(transaction_count) FILTER (quarter = 1), 0) AS q1,
        coalesce(avg(transaction_count) FILTER (quarter = 2), 0) AS q2,
        coalesce(avg(transaction_count) FILTER (quarter = 3), 0) AS q3,
        coalesce(avg(transaction_count) FILTER (quarter = 4), 0) AS q4
    FROM selected_regions
    JOIN seasonal_patterns USING (region_en)
    WHERE region_label IS NOT NULL AND (year_list IS NULL OR year IN year_list)
    GROUP BY ALL
)
