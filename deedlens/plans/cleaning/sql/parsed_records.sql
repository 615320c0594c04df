-- uses: extract_records, alias_lines
-- Every record with its texts parsed, and the record as it came in the struct "raw".
WITH stripped AS (
    SELECT
        raw,
        regexp_replace(
            COLUMNS(* EXCLUDE raw), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'
        ) AS "\0"
    FROM (
        SELECT
            raw,
            replace(price, ',', '') AS price_text,
            replace(area, ',', '') AS area_text,
            replace(price_per_m2_original, ',', '') AS unit_price_text,
            property_count AS count_text,
            date_gregorian AS date_text,
            date_hijri AS lunar_date,
            region_ar AS spelling,
            transaction_ref,
            plat,
            parcel,
            if(has_city_district, regexp_extract(city_district, '^[^/／]*'), city_raw) AS city,
            CASE
                WHEN regexp_matches(city_district, '[/／]')
                    THEN regexp_replace(city_district, '^[^/／]*[/／]', '')
                WHEN has_city_district THEN NULL
                WHEN has_district THEN district
                ELSE ''
            END AS district
        FROM extract_records AS raw
    )
),
typed AS (
    SELECT
        *,
        list_transform(
            [price_text, area_text, unit_price_text, count_text],
            lambda digits: CASE
                WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(digits AS DOUBLE))
                THEN try_cast(digits AS DOUBLE)
            END
        ) AS numbers,
        CASE
            WHEN regexp_full_match(date_text, '\d{4}/\d\d?/\d\d?( \d\d?:\d\d?)?')
                THEN try_strptime(date_text, ['%Y/%m/%d', '%Y/%m/%d %H:%M'])
            WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?')
                THEN try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
            WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(date_text, ['%m/%d/%Y', '%d/%m/%Y'])
        END AS moment,
        coalesce(
            (
                SELECT canonical_ar FROM alias_lines
                WHERE variant = spelling ORDER BY alias_id DESC LIMIT 1
            ),
            raw.region_ar
        ) AS region_ar
    FROM stripped
)
SELECT
    raw,
    raw.layout,
    raw.row_id,
    raw.source_file,
    raw.property_classification,
    raw.property_type,
    region_ar,
    coalesce(
        (
            SELECT canonical_en FROM alias_lines
            WHERE canonical_ar = region_ar ORDER BY alias_id DESC LIMIT 1
        ),
        'Unknown'
    ) AS region_en,
    if(raw.layout = 'standard' AND NOT raw.has_city_district, raw.city_raw, city) AS city,
    district,
    if(year(moment) BETWEEN 1678 AND 2261, moment::DATE, NULL) AS date_gregorian,
    year(date_gregorian)::INT AS year,
    quarter(date_gregorian)::INT AS quarter,
    (year(date_gregorian) * 100 + quarter(date_gregorian))::INT AS year_quarter,
    numbers[1] AS price,
    numbers[2] AS area,
    numbers[3] AS supplied_unit_price,
    coalesce(try_cast(trunc(numbers[4]) AS BIGINT), 1) AS property_count,
    coalesce(numbers[1] > 0 AND numbers[2] > 0, false) AS is_sale,
    nullif(transaction_ref, '') AS transaction_ref,
    nullif(lunar_date, '') AS lunar_date,
    nullif(spelling, '') AS spelling,
    plat,
    parcel
FROM typed
