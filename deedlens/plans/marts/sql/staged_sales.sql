-- uses: loaded_sales
SELECT
    loaded_sales.*,
    coalesce(label, 'Other') AS classification_en,
    property_classification AS classification_ar,
    price / area AS price_per_m2
FROM loaded_sales
-- The registry's four property classes and their English labels.
LEFT JOIN (
    VALUES
        ('سكني', 'Residential'),
        ('تجاري', 'Commercial'),
        ('زراعي', 'Agricultural'),
        ('صناعي', 'Industrial')
) AS classes (name, label) ON name = property_classification
WHERE least(price, area) > 0 AND isfinite(price) AND isfinite(area) AND year IS NOT NULL
