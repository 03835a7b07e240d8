"""Category counts and user-category affinity over the shop log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.category import category_of, is_known
from eventlens.functions.dates import utc_date, week_start
from eventlens.functions.weights import event_weight


def category_distribution(logs: DataFrame) -> DataFrame:
    """``category, count`` per derived category; ``Unknown`` and null are groups."""
    return (logs.select(category_of(F.col("product_metadata")).alias("category"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("count")))


def top_categories(distribution: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent categories, count descending then category (nulls first)."""
    top = distribution.orderBy(F.desc("count"), F.asc_nulls_first("category")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc_nulls_first("category")))
    return top.select(rank.cast("int").alias("rank"), "category", "count")


def known_category_events(logs: DataFrame) -> DataFrame:
    """Rows whose derived category is neither null nor exactly ``Unknown``."""
    with_cat = logs.withColumn("category", category_of(F.col("product_metadata")))
    return with_cat.where(is_known(F.col("category")))


def user_affinity(logs: DataFrame, weights: dict | None = None) -> DataFrame:
    """``user_id, category, affinity_score``: summed event weights per known category.

    A null user forms one group. Only the three needed columns are read, and the
    partial aggregate runs before the shuffle, so each task ships one row per
    (user, category) it saw rather than its raw rows.
    """
    rows = logs.select(
        "user_id",
        category_of(F.col("product_metadata")).alias("category"),
        event_weight(F.col("event_type"), weights).alias("weight"),
    ).where(is_known(F.col("category")))
    return rows.groupBy("user_id", "category").agg(F.sum("weight").cast("bigint").alias("affinity_score"))


def ordered_affinity(affinity: DataFrame, n: int | None = 20) -> DataFrame:
    """Affinity in user order (nulls first), score descending, then category.

    The limit is global, not per user. ``n=None`` gives the whole export order.
    """
    order = [F.asc_nulls_first("user_id"), F.desc("affinity_score"), F.asc("category")]
    if n is None:
        return affinity.orderBy(*order)
    top = affinity.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "category", "affinity_score")


def top_category_per_user(affinity: DataFrame) -> DataFrame:
    """Each user's strongest category: score descending, then category ascending."""
    best = F.min(F.struct((-F.col("affinity_score")).alias("neg"), F.col("category")))
    return (affinity.groupBy("user_id").agg(best.alias("b"))
            .select("user_id", F.col("b.category").alias("top_category")))


def user_profiles(affinity: DataFrame) -> DataFrame:
    """One row per user: ``categories`` = array of (category, affinity_score), strongest first.

    A user's list is bounded by the number of distinct categories, so gathering
    it per user is safe; the sort runs inside the array, not across rows.
    """
    entries = F.collect_list(F.struct((-F.col("affinity_score")).alias("neg"), F.col("category")))
    ordered = F.transform(
        F.array_sort(entries),
        lambda e: F.struct(e["category"].alias("category"), (-e["neg"]).cast("bigint").alias("affinity_score")),
    )
    return affinity.groupBy("user_id").agg(ordered.alias("categories"))


def lookup_user_profiles(profiles: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Profiles of the requested users; unknown users give no row (a semi-join)."""
    return profiles.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")


def weekly_category_trends(logs: DataFrame) -> DataFrame:
    """Per category and week (Monday start, UTC): log rows, distinct users, purchase rows.

    Rows of every event type count; users are distinct non-null ids; purchases
    are rows whose event type is exactly ``purchase``. Weeks are computed from
    the UTC calendar date, independent of the session time zone.
    """
    monday = week_start(utc_date(F.col("timestamp")))
    rows = logs.select(category_of(F.col("product_metadata")).alias("category"), monday.alias("week_start"),
                       "user_id", "event_type")
    return rows.groupBy("category", "week_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "purchase").cast("bigint").alias("purchases"))
