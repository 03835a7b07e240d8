"""The product catalogue as the log last recorded it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.category import category_of
from eventlens.functions.game_json import (
    INTEGER_TYPES,
    distinct_top_level_keys,
    is_object_text,
    json_fields,
    single_json_value,
)


def product_catalog(logs: DataFrame) -> DataFrame:
    """``product_id, category, brand, stock, updated_at`` from each product's latest usable metadata.

    Metadata is usable when it is one JSON object without a repeated top-level key;
    of rows at one time, the greatest text counts. A brand that is no string and a
    stock that is no whole number are null. Fields are read from the latest texts
    only, one per product.
    """
    text = F.col("product_metadata")
    usable = (single_json_value(text) & is_object_text(text) & distinct_top_level_keys(text)
              & json_fields(text, ["brand", "stock"])["_broken"].isNull())
    latest = (logs.where(F.col("product_id").isNotNull() & usable).groupBy("product_id")
              .agg(F.max(F.struct("timestamp", "product_metadata")).alias("last"))
              .select("product_id", "last.*"))
    fields = latest.withColumn("fields", json_fields(text, ["brand", "stock"]))

    def typed(name: str, kinds: list[str], sql_type: str):
        kind = F.schema_of_variant(F.col(f"fields.{name}"))
        return F.when(kind.isin(*kinds), F.expr(f"try_variant_get(fields.{name}, '$', '{sql_type}')")).alias(name)

    return fields.select("product_id", category_of(text).alias("category"), typed("brand", ["STRING"], "string"),
                         typed("stock", INTEGER_TYPES, "bigint"), F.col("timestamp").alias("updated_at"))
