"""Descriptions of the published tables and columns, stored in the catalog for SQL users."""

SOURCE_DESCRIPTION = (
    "Every reported sale after cleaning, undated and repeated ones included."
)

TABLE_DESCRIPTIONS = {
    "region_aliases": "The hand-kept spellings of the regions, one row per line of the list.",
    "staged_sales": "The valid, dated sales, with class labels and a price per square metre.",
    "seasonal_patterns": "Number, value and typical price of sales per region and quarter.",
    "emerging_cities": "Cities ranked by the compound annual growth of their number of sales.",
    "deal_size_trends": "Rounded median and mean price and area per quarter, region and class.",
}

COLUMN_DESCRIPTIONS = {
    "region_ar": "Canonical Arabic name of the region, or an unlisted spelling as it came.",
    "region_en": "English name of the region; Unknown if its spelling is not listed.",
    "city": "Arabic name of the city, as the registry spelt it.",
    "district": "Arabic name of the district within the city.",
    "date_gregorian": "Day of the sale; null if the extract's date could not be read.",
    "year": "Calendar year of the sale.",
    "quarter": "Calendar quarter of the sale, 1 to 4.",
    "year_quarter": "Year times 100 plus quarter, so 202004 is the last quarter of 2020.",
    "property_classification": "Arabic class of the property, as delivered.",
    "property_type": "Plot, flat, villa and so on, in Arabic; only some extracts report it.",
    "property_count": "Number of properties in the deal.",
    "area": "Area in square metres.",
    "price": "Price of the whole deal in riyals.",
    "source_file": "Name of the extract file that reported the sale.",
    "classification_ar": "Arabic label of the class.",
    "classification_en": "Residential, Commercial, Agricultural, Industrial or Other.",
    "price_per_m2": "Price divided by area.",
    "transaction_count": "Number of reported sales; a repeated report counts again.",
    "total_value": "Sum of the prices.",
    "median_price": "Exact median price.",
    "median_area": "Exact median area.",
    "median_price_per_m2": "Exact median of the sales' own prices per square metre.",
    "avg_deal_value": "Total value divided by the number of sales.",
    "avg_price": "Mean price.",
    "avg_area": "Mean area.",
    "base_year": "The city's first year with sales.",
    "latest_year": "The city's last year with sales.",
    "year_span": "Latest year minus base year.",
    "base_transactions": "Number of sales in the base year.",
    "latest_transactions": "Number of sales in the latest year.",
    "base_value": "Sum of the prices in the base year.",
    "latest_value": "Sum of the prices in the latest year.",
    "latest_median_price": "Exact median price in the latest year.",
    "latest_median_price_per_m2": "Exact median price per square metre in the latest year.",
    "transaction_cagr": "Compound annual growth of the number of sales; 0.1 is 10% a year.",
    "value_cagr": "Compound annual growth of the sum of the prices.",
    "growth_rank": "Place by growth of the number of sales, 1 being the fastest.",
}
