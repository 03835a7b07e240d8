"""Abandoned carts and their follow-up label.

A cart is a row with event type exactly ``cart`` and a non-null session and
product. It is abandoned when no row of the same session and product is a
purchase, whoever made it. Each abandoned (session, user, product) gets the
greatest known category of its cart rows, else ``Unknown``, and is labelled
``High_Discount`` when that category is the user's top affinity category,
otherwise ``Standard_Reminder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.category import UNKNOWN_CATEGORY, category_of, is_known
from eventlens.operators.affinity import top_category_per_user

HIGH_DISCOUNT = "High_Discount"
STANDARD_REMINDER = "Standard_Reminder"


def abandoned_carts(logs: DataFrame) -> DataFrame:
    """``session_id, user_id, product_id, category`` for carts never bought in their session.

    Rows are first reduced per (session, product, user) with a partial
    aggregate; the purchase test then looks across users of one session and
    product with a window, which reuses that shuffle's keys.
    """
    et = F.col("event_type")
    cat = category_of(F.col("product_metadata"))
    rows = logs.where(F.col("session_id").isNotNull() & F.col("product_id").isNotNull()
                      & et.isin("cart", "purchase"))
    per_user = rows.groupBy("session_id", "product_id", "user_id").agg(
        F.max(F.when(et == "cart", F.lit(True))).alias("carted"),
        F.max(F.when(et == "purchase", F.lit(True))).alias("bought"),
        F.max(F.when((et == "cart") & is_known(cat), cat)).alias("cart_category"),
    )
    bought_any = F.max(F.coalesce(F.col("bought"), F.lit(False))).over(
        Window.partitionBy("session_id", "product_id"))
    return (per_user.withColumn("bought_any", bought_any)
            .where(F.col("carted") & ~F.col("bought_any"))
            .select("session_id", "user_id", "product_id",
                    F.coalesce(F.col("cart_category"), F.lit(UNKNOWN_CATEGORY)).alias("category")))


def label_discounts(abandoned: DataFrame, affinity: DataFrame) -> DataFrame:
    """Add ``label``: ``High_Discount`` if the cart's category is the user's top one."""
    top = top_category_per_user(affinity.where(F.col("user_id").isNotNull()))
    joined = abandoned.join(top, "user_id", "left")
    high = F.col("user_id").isNotNull() & (F.col("category") == F.col("top_category"))
    return joined.select("session_id", "user_id", "product_id", "category",
                         F.when(high, F.lit(HIGH_DISCOUNT)).otherwise(F.lit(STANDARD_REMINDER)).alias("label"))


def referrer_group(ref):
    """Traffic source of a session: the five named channels, ``partner`` links, else ``other``."""
    named = ref.isin("direct", "search", "email", "social", "ads")
    return F.when(named, ref).when(ref.startswith("http"), F.lit("partner")).otherwise(F.lit("other"))


def conversion_by_referrer(logs: DataFrame) -> DataFrame:
    """Cart-to-purchase conversion per traffic source.

    A cart is a distinct (session, product) with a row of event type exactly
    ``cart`` (both non-null); it converts when the same session and product
    has a ``purchase`` row. Its source is the greatest referrer on its cart
    rows (the referrer is fixed within a session).
    """
    et = F.col("event_type")
    rows = logs.where(F.col("session_id").isNotNull() & F.col("product_id").isNotNull()
                      & et.isin("cart", "purchase"))
    per_cart = rows.groupBy("session_id", "product_id").agg(
        F.max(F.when(et == "cart", F.lit(True))).alias("carted"),
        F.max(F.when(et == "purchase", F.lit(True))).alias("bought"),
        F.max(F.when(et == "cart", F.col("referrer"))).alias("referrer"))
    carted = per_cart.where(F.col("carted")).withColumn("referrer_group", referrer_group(F.col("referrer")))
    return carted.groupBy("referrer_group").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(F.col("bought").isNotNull()).cast("bigint").alias("converted"),
    ).withColumn("conversion_rate", F.col("converted") / F.col("carts"))
