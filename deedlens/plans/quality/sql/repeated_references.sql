-- uses: parsed_records
SELECT
    transaction_ref,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    min(source_file) AS first_file,
    max(source_file) AS last_file,
    count(DISTINCT (date_gregorian, price, area)) AS version_count,
    if(version_count = 1, 'copy', 'conflict') AS repeat_kind
FROM parsed_records
WHERE transaction_ref IS NOT NULL
GROUP BY transaction_ref
HAVING row_count > 1
