"""Product-metadata audit: the first defect of each row, in a fixed order.

``null_metadata``; ``invalid_json`` (not one JSON object, or a repeated top-level key);
``no_category`` (no top-level ``category``); ``non_string_category``;
``empty_category``; ``pattern_mismatch`` (the pattern-derived category differs
from the JSON value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.category import category_of
from eventlens.functions.game_json import distinct_top_level_keys, is_object_text, json_fields, single_json_value

# Defect names, in the order they are tested.
METADATA_ISSUES = ["null_metadata", "invalid_json", "no_category", "non_string_category",
                   "empty_category", "pattern_mismatch"]


def with_metadata_issue(logs: DataFrame) -> DataFrame:
    """Add ``issue``: the first defect of the row's product metadata, or null."""
    text = F.col("product_metadata")
    parsed = logs.withColumn("_meta", json_fields(text, ["category"]))
    # a category that is an object with repeated keys has no variant form, but it can be read as text
    broken = (F.col("_meta._broken").isNotNull()
              & json_fields(text, ["category"], "string")["_broken"].isNotNull())
    cat_text = F.expr("variant_get(_meta.category, '$', 'string')")
    issue = (F.when(text.isNull(), F.lit("null_metadata"))
             .when(~single_json_value(text) | ~is_object_text(text) | ~distinct_top_level_keys(text) | broken,
                   F.lit("invalid_json"))
             .when(~F.array_contains(F.json_object_keys(text), "category"), F.lit("no_category"))
             .when(F.coalesce(F.schema_of_variant(F.col("_meta.category")), F.lit("")) != "STRING",
                   F.lit("non_string_category"))
             .when(cat_text == "", F.lit("empty_category"))
             .when(category_of(text) != cat_text, F.lit("pattern_mismatch")))
    # the one-row generator keeps filters on ``issue`` from re-parsing the text per check
    checked = parsed.withColumn("_issue", issue)
    return checked.select(*logs.columns, F.inline(F.array(F.struct(F.col("_issue").alias("issue")))))


def metadata_issue_counts(flagged: DataFrame) -> DataFrame:
    """``issue, rows, products`` for every issue with at least one row."""
    return (flagged.where(F.col("issue").isNotNull()).groupBy("issue")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("product_id").alias("products")))
