"""Key columns that identify a location, a market or a sale."""

# City names are not unique across regions, nor district names across cities.
CITY_KEY = ("region_en", "city")
DISTRICT_KEY = (*CITY_KEY, "district")
PARCEL_KEY = (*DISTRICT_KEY, "plat", "parcel")
LOCAL_MARKET_KEY = (*DISTRICT_KEY, "classification_en")

# Output columns for an individual staged sale.
DEAL_COLUMNS = (*LOCAL_MARKET_KEY, "date_gregorian", "property_count", "area", "price")

# The warehouse table has no primary key; rows that match on all these columns are duplicates.
SALE_DEDUP_KEY = (
    "region_ar",
    "city",
    "district",
    "date_gregorian",
    "property_classification",
    "area",
    "price",
)
