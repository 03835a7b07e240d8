"""Shop jobs against plain SQL statements of their results, run in DuckDB over the same tables."""

import pytest

from eventlens.plans import shop
from tests.oracle import assert_same

CASES = [
    ("purchase_items", shop.purchase_items, shop.PURCHASE_ITEMS_SQL),
    ("session_item_pairs", shop.session_item_pairs, shop.SESSION_ITEM_PAIRS_SQL),
    ("market_basket", shop.market_basket, shop.MARKET_BASKET_SQL),
    ("top_pairs", shop.top_pairs, shop.TOP_PAIRS_SQL),
    ("event_categories", shop.event_categories, shop.EVENT_CATEGORIES_SQL),
    ("category_distribution", shop.category_distribution, shop.CATEGORY_DISTRIBUTION_SQL),
    ("top_categories", shop.top_categories, shop.TOP_CATEGORIES_SQL),
    ("known_category_events", shop.known_category_events, shop.KNOWN_CATEGORY_EVENTS_SQL),
    ("weighted_events", shop.weighted_events, shop.WEIGHTED_EVENTS_SQL),
    ("user_affinity", shop.user_affinity, shop.USER_AFFINITY_SQL),
    ("ordered_affinity", shop.ordered_affinity, shop.ORDERED_AFFINITY_SQL),
    ("repeated_log_rows", shop.repeated_log_rows, shop.REPEATED_LOG_ROWS_SQL),
    ("abandoned_carts", shop.abandoned_carts, shop.ABANDONED_CARTS_SQL),
    ("cart_abandonment", shop.cart_abandonment, shop.CART_ABANDONMENT_SQL),
    ("category_funnel", shop.category_funnel, shop.CATEGORY_FUNNEL_SQL),
    ("bought_with", shop.bought_with, shop.BOUGHT_WITH_SQL),
    ("pair_association_rules", shop.pair_association_rules, shop.PAIR_ASSOCIATION_RULES_SQL),
    ("referrer_conversion", shop.referrer_conversion, shop.REFERRER_CONVERSION_SQL),
    ("session_funnel_timing", shop.session_funnel_timing, shop.SESSION_FUNNEL_TIMING_SQL),
    ("weekly_category_trends", shop.weekly_category_trends, shop.WEEKLY_CATEGORY_TRENDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_hot_session_split_matches_sql(spark, sf001):
    from pyspark.sql import functions as F

    from eventlens.operators import basket
    from eventlens.sources.tables import read_table
    counts = basket.basket_counts(read_table(spark, sf001, "shop_events"))
    split = (basket.session_pair_weights(counts, hot_products=3).groupBy("item1", "item2")
             .agg(F.sum("weight").cast("bigint").alias("frequency")))
    assert_same(split, sf001, shop.MARKET_BASKET_SQL)


def test_repeated_rows_do_not_sort_whole_rows(spark, sf001):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for a log with many repeats
    try:
        plan = shop.repeated_log_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
