"""Property classes and their English labels."""

from __future__ import annotations

from pyspark.sql import Column

# Maps the registry's four property classes to their English labels.
CLASS_LABELS = {
    "سكني": "Residential",
    "تجاري": "Commercial",
    "زراعي": "Agricultural",
    "صناعي": "Industrial",
}
RESIDENTIAL = "Residential"
OTHER_CLASS = "Other"


def is_known_class(class_name: Column) -> Column:
    """Return true for the four known classes and false (never null) otherwise."""
    return class_name.isNotNull() & class_name.isin(*CLASS_LABELS)
