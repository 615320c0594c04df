-- uses: parsed_records
WITH votes AS (
    SELECT
        lunar_date,
        date_gregorian AS recovered_date,
        count(*) AS agreeing,
        sum(count(*)) OVER (PARTITION BY lunar_date) AS witnesses
    FROM parsed_records
    WHERE layout = 'standard' AND date_gregorian IS NOT NULL
    GROUP BY lunar_date, date_gregorian
    QUALIFY row_number() OVER (PARTITION BY lunar_date ORDER BY agreeing DESC, date_gregorian) = 1
)
SELECT
    row_id,
    lunar_date,
    recovered_date,
    coalesce(witnesses, 0)::BIGINT AS witness_rows,
    coalesce(agreeing, 0) AS agreeing_rows
FROM parsed_records
LEFT JOIN votes USING (lunar_date)
WHERE layout = 'standard' AND date_gregorian IS NULL
