-- uses: staged_sales
WITH quarters AS (
    SELECT
        (region_en, classification_en) AS series,
        date_trunc('quarter', date_gregorian) AS period,
        count(*) AS sales,
        median(price) AS price,
        median(area) AS area,
        median(price_per_m2) AS unit_price
    FROM staged_sales
    WHERE classification_en <> 'Other' AND date_gregorian IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.series[1] AS region_en,
    this.series[2] AS classification_en,
    (year(this.period) * 100 + quarter(this.period))::INT AS year_quarter,
    this.sales AS transaction_count,
    this.price AS median_price,
    this.area AS median_area,
    this.unit_price AS median_price_per_m2,
    this.price / qoq.price AS price_qoq,
    this.area / qoq.area AS area_qoq,
    this.unit_price / qoq.unit_price AS unit_price_qoq,
    this.price / yoy.price AS price_yoy,
    this.area / yoy.area AS area_yoy,
    this.unit_price / yoy.unit_price AS unit_price_yoy
FROM quarters AS this
LEFT JOIN quarters AS qoq
    ON qoq.series = this.series AND qoq.period = this.period - INTERVAL 3 MONTH
LEFT JOIN quarters AS yoy
    ON yoy.series = this.series AND yoy.period = this.period - INTERVAL 1 YEAR
