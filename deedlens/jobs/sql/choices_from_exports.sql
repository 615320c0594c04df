-- uses: seasonal_patterns
WITH lines AS (
    SELECT
        nullif(region_en, '') AS english, nullif(region_ar, '') AS arabic, year,
        row_number() OVER (ORDER BY region_en, year, quarter, region_ar) AS line_no
    FROM seasonal_patterns
),
options AS (
    SELECT 'region' AS filter_name, 0 AS year, english AS option_value,
        arg_max_null(arabic, first_line) AS arabic
    FROM (SELECT english, arabic, min(line_no) AS first_line FROM lines GROUP BY ALL)
    WHERE english IS NOT NULL
    GROUP BY english
    UNION ALL
    SELECT DISTINCT 'year', year, year::VARCHAR, year::VARCHAR FROM lines
)
SELECT
    lang,
    filter_name,
    row_number() OVER (PARTITION BY lang, filter_name ORDER BY year, option_value)::INT
        AS list_position,
    option_value,
    if(lang = 'ar', arabic, option_value) AS option_label
FROM options, (VALUES ('en'), ('ar')) AS languages(lang)
