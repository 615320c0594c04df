-- uses: file_headers
SELECT
    file_name,
    layout,
    starts_with(header_line, chr(65279)) AS has_bom,
    header_count,
    array_to_string(found, ',') AS column_order,
    array_to_string(list_filter(listed, lambda name: name NOT IN found), ',') AS missing_columns,
    unknown_headers,
    list_has_all(found, ['price', 'area', 'date_gregorian']) AS loadable
FROM (
    SELECT
        file_name, layout, header_line,
        count(*)::INT AS header_count,
        coalesce(list(column_name ORDER BY place) FILTER (column_name IS NOT NULL), []) AS found,
        coalesce(string_agg(header, ',' ORDER BY place) FILTER (column_name IS NULL), '')
            AS unknown_headers
    FROM file_headers
    GROUP BY ALL
)
JOIN (
    SELECT layout, list(column_name ORDER BY column_name) AS listed FROM listed_headers GROUP BY ALL
) USING (layout)
UNION ALL BY NAME
SELECT DISTINCT file_name, layout FROM file_headers WHERE layout = 'skipped'
