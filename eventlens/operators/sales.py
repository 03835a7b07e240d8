"""Sales by day and category, and how many new shoppers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.category import category_of
from eventlens.functions.dates import utc_date, week_start


def sales_report(logs: DataFrame) -> DataFrame:
    """``level, day, category, units, buyers, revenue`` per day and category, per day, and in total.

    Sales are rows of type exactly ``purchase``. A price that is null or not finite
    adds nothing. Rows are first summed up per buyer, so the three levels together
    cost three rows per buyer, day and category, not three per sale.
    """
    price = F.when(F.isnan("price") | (F.abs("price") == float("inf")), 0.0).otherwise(F.coalesce("price", F.lit(0.0)))
    sales = (logs.where(F.col("event_type") == "purchase")
             .select(utc_date(F.col("timestamp")).alias("day"),
                     category_of(F.col("product_metadata")).alias("category"), "user_id", price.alias("price"))
             .groupBy("day", "category", "user_id")
             .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue")))
    day, category = F.col("day"), F.col("category")
    level = F.when(F.grouping("day") == 1, "total").when(F.grouping("category") == 1, "day").otherwise("category")
    return (sales.groupingSets([[day, category], [day], []], day, category)
            .agg(level.alias("level"), F.sum("units").cast("bigint").alias("units"),
                 F.count_distinct("user_id").alias("buyers"), F.sum("revenue").alias("revenue"))
            .select("level", "day", "category", "units", "buyers", "revenue"))


def user_retention(logs: DataFrame) -> DataFrame:
    """``cohort_week, week_number, cohort_users, active_users, retention`` of users by their first week.

    Weeks start on Monday (UTC). A user is active in a week with any event. Each user
    is one row with a set of weeks, which grows with the time span and not with the
    number of events.
    """
    week = week_start(utc_date(F.col("timestamp")))
    users = logs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = (users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # a few rows per week by now; all users of a cohort are active in its own week
    cohort = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "week_number", cohort.alias("cohort_users"), "active_users",
                         (F.col("active_users") / cohort).alias("retention"))
