"""Shop clickstream jobs over the stored ``shop_events`` table.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. Where a job's result can be stated in plain SQL, the statement
sits beside it as ``*_SQL``; the test suite runs it in DuckDB over the same
Parquet tables and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.category import category_of
from eventlens.functions.weights import weight_events
from eventlens.operators import affinity, basket, carts, catalog, funnel, profiling, sales
from eventlens.operators.audit import metadata_issue_counts, with_metadata_issue
from eventlens.sources.tables import read_table, read_table_for_parsing

SHOP_EVENTS = "shop_events"


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHOP_EVENTS)


# Category of one shop_events row in DuckDB, for the statements below.
CATEGORY_SQL_EXPR = """CASE WHEN product_metadata IS NULL THEN NULL
       WHEN regexp_extract(product_metadata, '"category":\\s*"([^"]+)"', 1) = '' THEN 'Unknown'
       ELSE regexp_extract(product_metadata, '"category":\\s*"([^"]+)"', 1) END"""

PURCHASE_ITEMS_SQL = "SELECT session_id, product_id FROM shop_events WHERE event_type = 'purchase'"

SESSION_ITEM_PAIRS_SQL = """
SELECT a.session_id, a.product_id AS item1, b.product_id AS item2
FROM shop_events a JOIN shop_events b ON a.session_id = b.session_id
WHERE a.event_type = 'purchase' AND b.event_type = 'purchase'
  AND a.product_id < b.product_id"""

MARKET_BASKET_SQL = """
SELECT a.product_id AS item1, b.product_id AS item2, CAST(count(*) AS BIGINT) AS frequency
FROM shop_events a JOIN shop_events b ON a.session_id = b.session_id
WHERE a.event_type = 'purchase' AND b.event_type = 'purchase'
  AND a.product_id < b.product_id
GROUP BY 1, 2"""

TOP_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, item1, item2) AS INTEGER) AS rank,
       item1, item2, frequency
FROM ({MARKET_BASKET_SQL}) ORDER BY frequency DESC, item1, item2 LIMIT 20"""

EVENT_CATEGORIES_SQL = f"SELECT *, {CATEGORY_SQL_EXPR} AS category FROM shop_events"

CATEGORY_DISTRIBUTION_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS count FROM ({EVENT_CATEGORIES_SQL}) GROUP BY category"""

TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, category ASC NULLS FIRST) AS INTEGER) AS rank,
       category, count
FROM ({CATEGORY_DISTRIBUTION_SQL}) ORDER BY count DESC, category ASC NULLS FIRST LIMIT 20"""

KNOWN_CATEGORY_EVENTS_SQL = f"""
SELECT * FROM ({EVENT_CATEGORIES_SQL}) WHERE category IS NOT NULL AND category <> 'Unknown'"""

WEIGHTED_EVENTS_SQL = """
SELECT *, CAST(CASE WHEN event_type = 'purchase' THEN 5 WHEN event_type = 'cart' THEN 3 ELSE 1 END AS INTEGER) AS weight
FROM shop_events"""

USER_AFFINITY_SQL = f"""
SELECT user_id, category,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN 5 WHEN event_type = 'cart' THEN 3 ELSE 1 END) AS BIGINT)
         AS affinity_score
FROM ({KNOWN_CATEGORY_EVENTS_SQL}) GROUP BY user_id, category"""

ORDERED_AFFINITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id ASC NULLS FIRST, affinity_score DESC, category) AS INTEGER)
         AS rank, user_id, category, affinity_score
FROM ({USER_AFFINITY_SQL})
ORDER BY user_id ASC NULLS FIRST, affinity_score DESC, category LIMIT 20"""

REPEATED_LOG_ROWS_SQL = """
SELECT timestamp, session_id, user_id, event_type, product_id, price, referrer, user_metadata,
       product_metadata, CAST(count(*) AS BIGINT) AS copies
FROM shop_events GROUP BY ALL HAVING count(*) >= 2"""

ABANDONED_CARTS_SQL = f"""
SELECT c.session_id, c.user_id, c.product_id,
       coalesce(max(CASE WHEN c.category IS NOT NULL AND c.category <> 'Unknown' THEN c.category END),
                'Unknown') AS category
FROM ({EVENT_CATEGORIES_SQL}) c
WHERE c.event_type = 'cart' AND c.session_id IS NOT NULL AND c.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_events p WHERE p.event_type = 'purchase'
                  AND p.session_id = c.session_id AND p.product_id = c.product_id)
GROUP BY c.session_id, c.user_id, c.product_id"""

CART_ABANDONMENT_SQL = f"""
WITH aff AS ({USER_AFFINITY_SQL}),
top AS (SELECT user_id, category FROM (
          SELECT user_id, category,
                 row_number() OVER (PARTITION BY user_id ORDER BY affinity_score DESC, category) AS r
          FROM aff WHERE user_id IS NOT NULL) WHERE r = 1)
SELECT a.session_id, a.user_id, a.product_id, a.category,
       CASE WHEN a.user_id IS NOT NULL AND t.category = a.category THEN 'High_Discount'
            ELSE 'Standard_Reminder' END AS label
FROM ({ABANDONED_CARTS_SQL}) a LEFT JOIN top t ON a.user_id = t.user_id"""

CATEGORY_FUNNEL_SQL = f"""
SELECT category,
       CAST(count(DISTINCT CASE WHEN event_type = 'view' THEN session_id END) AS BIGINT) AS view_sessions,
       CAST(count(DISTINCT CASE WHEN event_type = 'cart' THEN session_id END) AS BIGINT) AS cart_sessions,
       CAST(count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END) AS BIGINT) AS purchase_sessions
FROM ({EVENT_CATEGORIES_SQL}) GROUP BY category"""

BOUGHT_WITH_SQL = f"""
WITH p AS ({MARKET_BASKET_SQL}),
e AS (SELECT item1 AS product_id, item2 AS partner_id, frequency FROM p
      UNION ALL SELECT item2, item1, frequency FROM p)
SELECT product_id, CAST(r AS INTEGER) AS rank, partner_id, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY frequency DESC, partner_id) AS r FROM e)
WHERE r <= 5"""

PAIR_ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT session_id, product_id FROM shop_events
           WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT session_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS sessions FROM b GROUP BY product_id),
both_ AS (SELECT x.product_id AS antecedent, y.product_id AS consequent, count(*) AS both_sessions
          FROM b x JOIN b y ON x.session_id = y.session_id AND x.product_id <> y.product_id
          GROUP BY 1, 2)
SELECT antecedent, consequent, CAST(both_sessions AS BIGINT) AS both_sessions,
       both_sessions / sa.sessions AS confidence,
       (both_sessions / sa.sessions) / (sc.sessions / n.n) AS lift
FROM both_ JOIN s sa ON sa.product_id = antecedent JOIN s sc ON sc.product_id = consequent, n"""

METADATA_AUDIT_SQL = None  # JSON validity rules need a duplicate-key check DuckDB lacks; tested in Python.


def purchase_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows of the log projected to session and product, repeats and nulls kept."""
    return basket.purchase_items(_logs(spark, tables_dir))


def session_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of purchase rows of one session with ascending products, as rows."""
    return basket.session_item_pairs(_logs(spark, tables_dir))


def market_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two products are bought together in one session (row pairs)."""
    return basket.market_basket(_logs(spark, tables_dir))


def top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent bought-together pairs, ranked from 1."""
    return basket.top_pairs(basket.market_basket(_logs(spark, tables_dir)), n=20)


def event_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its pattern-derived category."""
    logs = _logs(spark, tables_dir)
    return logs.withColumn("category", category_of(F.col("product_metadata")))


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per derived category, with ``Unknown`` and null as their own groups."""
    return affinity.category_distribution(_logs(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent categories, ranked from 1."""
    return affinity.top_categories(affinity.category_distribution(_logs(spark, tables_dir)), n=20)


def known_category_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows whose category is known (not null, not ``Unknown``)."""
    return affinity.known_category_events(_logs(spark, tables_dir))


def weighted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row weighted by its event type: purchase 5, cart 3, else 1."""
    return weight_events(_logs(spark, tables_dir))


def user_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted interest of each user in each known category."""
    return affinity.user_affinity(_logs(spark, tables_dir))


def ordered_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty affinity rows in user order, strongest first within a user."""
    return affinity.ordered_affinity(affinity.user_affinity(_logs(spark, tables_dir)), n=20)


def user_category_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user nesting its category scores, strongest first."""
    return affinity.user_profiles(affinity.user_affinity(_logs(spark, tables_dir)))


def bought_with(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's five most frequent bought-together partners."""
    return basket.bought_with(basket.market_basket(_logs(spark, tables_dir)), k=5)


def repeated_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows stored more than once, with their number of copies."""
    return profiling.repeated_rows(_logs(spark, tables_dir))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carted products never bought in the same session."""
    return carts.abandoned_carts(_logs(spark, tables_dir))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abandoned carts labelled for a discount or a plain reminder."""
    logs = _logs(spark, tables_dir)
    return carts.label_discounts(carts.abandoned_carts(logs), affinity.user_affinity(logs))


def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: sessions that viewed, carted and bought a product of it."""
    from eventlens.operators.funnel import category_funnel as funnel
    return funnel(_logs(spark, tables_dir))


def pair_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence and lift of 'bought X, also bought Y' over session baskets."""
    return basket.pair_association_rules(_logs(spark, tables_dir))


def metadata_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and products per kind of product-metadata defect."""
    return metadata_issue_counts(with_metadata_issue(read_table_for_parsing(spark, tables_dir, SHOP_EVENTS)))


def shop_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the log in order with their types, and the total row count."""
    return profiling.schema_profile(_logs(spark, tables_dir)).select(
        "position", "column_name", "data_type", "row_count")


def approx_category_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users reached per category."""
    from eventlens.operators.mining import approx_category_reach as reach
    return reach(_logs(spark, tables_dir))


def approx_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent pairs, without counting every pair."""
    from eventlens.operators.mining import approx_top_pairs as top
    return top(_logs(spark, tables_dir), k=20)


def co_purchase_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products grouped into clusters of the bought-together graph (pairs bought twice or more)."""
    from eventlens.operators.mining import co_purchase_components as components
    return components(basket.market_basket(_logs(spark, tables_dir)))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sets bought together in at least 0.2% of session baskets (and twice)."""
    from eventlens.operators.mining import frequent_itemsets as itemsets
    return itemsets(_logs(spark, tables_dir))




def cart_conversion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each held-out carted product is bought in its session; model saved."""
    import logging

    from eventlens.operators.models import train_cart_conversion
    from eventlens.session import new_run_dir

    _, scored, auc = train_cart_conversion(_logs(spark, tables_dir),
                                           f"{new_run_dir(spark, 'cart_conversion_model')}/model")
    logging.getLogger(__name__).info("cart conversion held-out AUC %.4f", auc)
    return scored


def category_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five categories per user, new to the user, from implicit ALS over category affinity."""
    from eventlens.operators.models import recommend_categories
    return recommend_categories(_logs(spark, tables_dir), k=5)


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users clustered into six segments by their category affinity shares."""
    from eventlens.operators.models import user_segments as segments
    return segments(_logs(spark, tables_dir), k=6)


def referrer_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of carted products bought in the same session, per traffic source."""
    return carts.conversion_by_referrer(_logs(spark, tables_dir))


REFERRER_CONVERSION_SQL = """
WITH c AS (
  SELECT session_id, product_id,
         bool_or(event_type = 'cart') AS carted, bool_or(event_type = 'purchase') AS bought,
         max(CASE WHEN event_type = 'cart' THEN referrer END) AS referrer
  FROM shop_events
  WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('cart', 'purchase')
  GROUP BY session_id, product_id)
SELECT CASE WHEN referrer IN ('direct', 'search', 'email', 'social', 'ads') THEN referrer
            WHEN starts_with(referrer, 'http') THEN 'partner' ELSE 'other' END AS referrer_group,
       count(*) AS carts, CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS converted,
       count(*) FILTER (WHERE bought) / count(*) AS conversion_rate
FROM c WHERE carted GROUP BY 1"""


def session_funnel_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from first view to first cart to first purchase, per session."""
    from eventlens.operators.funnel import session_funnel_timing as timing
    return timing(_logs(spark, tables_dir))


SESSION_FUNNEL_TIMING_SQL = """
WITH f AS (
  SELECT session_id,
         min(CASE WHEN event_type = 'view' THEN timestamp END) AS first_view,
         min(CASE WHEN event_type = 'cart' THEN timestamp END) AS first_cart,
         min(CASE WHEN event_type = 'purchase' THEN timestamp END) AS first_purchase
  FROM shop_events WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT session_id, first_view, first_cart, first_purchase,
       CASE WHEN first_cart >= first_view THEN (epoch_us(first_cart) - epoch_us(first_view)) / 1000000.0 END
         AS view_to_cart_seconds,
       CASE WHEN first_purchase >= first_cart THEN (epoch_us(first_purchase) - epoch_us(first_cart)) / 1000000.0 END
         AS cart_to_purchase_seconds
FROM f"""


def weekly_category_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct users and purchases per category and week, to spot rising categories."""
    return affinity.weekly_category_trends(_logs(spark, tables_dir))


WEEKLY_CATEGORY_TRENDS_SQL = f"""
SELECT category, CAST(date_trunc('week', CAST(timezone('UTC', timestamp) AS DATE)) AS DATE) AS week_start,
       count(*) AS rows, count(DISTINCT user_id) AS users,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
FROM ({EVENT_CATEGORIES_SQL}) GROUP BY 1, 2"""


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, buyers and revenue per day and category, per day, and for the whole log."""
    return sales.sales_report(_logs(spark, tables_dir))


SALES_REPORT_SQL = f"""
SELECT CASE WHEN grouping(day) = 1 THEN 'total' WHEN grouping(category) = 1 THEN 'day' ELSE 'category' END AS level,
       day, category, count(*) AS units, count(DISTINCT user_id) AS buyers,
       sum(CASE WHEN isfinite(price) THEN price ELSE 0 END) AS revenue
FROM (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM ({EVENT_CATEGORIES_SQL}))
WHERE event_type = 'purchase' GROUP BY GROUPING SETS ((day, category), (day), ())"""


def session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual first three event types of a session, with their session counts."""
    return funnel.session_paths(_logs(spark, tables_dir))


SESSION_PATHS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INTEGER) AS rank, path, count(*) AS sessions
FROM (SELECT list(event_type ORDER BY place) AS path
      FROM (SELECT session_id, event_type, row_number() OVER (
                PARTITION BY session_id
                ORDER BY timestamp, list_position(['view', 'cart', 'purchase'], event_type)) AS place
            FROM shop_events WHERE session_id IS NOT NULL AND event_type IN ('view', 'cart', 'purchase'))
      WHERE place <= 3 GROUP BY session_id)
GROUP BY path"""


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly cohort of new shoppers, how many are active in each later week."""
    return sales.user_retention(_logs(spark, tables_dir))


USER_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', timestamp)) AS DATE) AS week
               FROM shop_events WHERE user_id IS NOT NULL),
     cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
     sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS week_number, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_users"""


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's category, brand and stock as last logged."""
    return catalog.product_catalog(read_table_for_parsing(spark, tables_dir, SHOP_EVENTS))


BASKET_RECOMMENDATIONS_SQL = f"""
WITH chosen AS (SELECT DISTINCT session_id, product_id, event_type FROM shop_events
                WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('cart', 'purchase')),
     scores AS (SELECT session_id, partner_id AS product_id, CAST(sum(frequency) AS BIGINT) AS score
                FROM chosen JOIN ({BOUGHT_WITH_SQL}) USING (product_id)
                WHERE event_type = 'cart' GROUP BY session_id, partner_id)
SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM scores ANTI JOIN chosen USING (session_id, product_id) QUALIFY rank <= 5"""
