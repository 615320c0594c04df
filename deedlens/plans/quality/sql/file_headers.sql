-- uses: listed_headers
-- One row per header field of each file in the drop folder, with the column that it names.
WITH first_lines AS (
    SELECT
        file_name,
        CASE
            WHEN NOT file_name GLOB 'Deed-Sales-*.csv' THEN 'skipped'
            WHEN contains(file_name, '2023-Q1') THEN 'alternate'
            ELSE 'standard'
        END AS layout,
        min(line_no) AS header_line_no,
        arg_min(line_text, line_no) AS header_line,
        regexp_extract_all(
            ',' || replace(header_line, chr(65279), ''), ',("(?:[^"]|"")*"|[^,]*)', 1
        ) AS fields
    FROM extract_lines
    GROUP BY file_name
),
headers AS (
    SELECT
        *,
        generate_subscripts(fields, 1) AS place,
        regexp_replace(
            replace(regexp_replace(unnest(fields), '^"(.*)"$', '\1'), '""', '"'),
            '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'
        ) AS header
    FROM first_lines
)
SELECT headers.*, column_name
FROM headers
LEFT JOIN listed_headers USING (layout, header)
