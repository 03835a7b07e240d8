"""Product category, taken from the metadata text by pattern.

The category is a text match, not a JSON lookup: the first ``"category":``
followed by optional white space and a double-quoted run of non-quote
characters. A nested key that comes first wins and broken JSON can still match,
while a space before the colon, an empty or non-string value, or another key
case does not. Non-null text without a match is ``Unknown``; null text stays
null. Categories are kept exactly as written (case, spaces, Unicode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pattern that finds the category value inside the product metadata text.
CATEGORY_PATTERN = r'"category":\s*"([^"]+)"'
# Category given to non-null metadata whose text has no category match.
UNKNOWN_CATEGORY = "Unknown"


def category_of(metadata: Column) -> Column:
    """Derived category of one metadata value (null for null metadata)."""
    found = F.regexp_extract(metadata, CATEGORY_PATTERN, 1)
    return F.when(found == "", F.lit(UNKNOWN_CATEGORY)).otherwise(found)


def is_known(category: Column) -> Column:
    """True for a category that is neither null nor exactly ``Unknown``."""
    return category.isNotNull() & (category != F.lit(UNKNOWN_CATEGORY))


def with_category(logs: DataFrame, metadata_col: str = "product_metadata",
                  name: str = "category") -> DataFrame:
    """Add the derived category column to every log row."""
    return logs.withColumn(name, category_of(F.col(metadata_col)))
