"""Bought-together analysis: purchase items, session pairs and pair frequencies.

A purchase is a row whose ``event_type`` is exactly ``purchase``. Pair
frequency counts row pairs, not sessions: a session holding A twice and B once
adds 2 to (A, B). Rows with a null session or product never pair, and a
product never pairs with itself.

Scale notes. Repeats are collapsed first to ``(session, product, n)`` with a
map-side partial aggregate, so a session's cost depends on its distinct
products, not its rows. Pairs are then a self-join on the session. A session
with many distinct products is split: its left side is salted by product hash
into several groups and its right side copied to each, so no single task
enumerates the whole of a hot session's pairs. The split size is a tuning
parameter only; every pair is still produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct products per session above which a session's pairs are split across tasks.
HOT_SESSION_PRODUCTS = 2000


def purchase_items(logs: DataFrame) -> DataFrame:
    """``session_id, product_id`` of every purchase row, repeats and nulls kept."""
    return logs.where(F.col("event_type") == F.lit("purchase")).select("session_id", "product_id")


def basket_counts(logs: DataFrame, distinct: bool = False) -> DataFrame:
    """``session_id, product_id, n``: purchase rows per session and product.

    ``distinct=True`` sets ``n`` to 1, treating each session as a set of products.
    """
    items = purchase_items(logs).where(F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
    counted = items.groupBy("session_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    if distinct:
        counted = counted.select("session_id", "product_id", F.lit(1).cast("bigint").alias("n"))
    return counted


def session_pair_weights(counts: DataFrame, hot_products: int = HOT_SESSION_PRODUCTS) -> DataFrame:
    """``session_id, item1, item2, weight`` for item1 < item2 in one session.

    ``weight`` is ``n1 * n2``, the number of row pairs the two products form.
    """
    # sizes are summed up before the shuffle, so a hot session is not gathered to be counted
    sized = counts.join(counts.groupBy("session_id").agg(F.count(F.lit(1)).alias("m")), "session_id")
    left = sized.select("session_id", F.col("product_id").alias("item1"), F.col("n").alias("n1"), "m")
    right = sized.select("session_id", F.col("product_id").alias("item2"), F.col("n").alias("n2"), "m")

    cold_l = left.where(F.col("m") <= hot_products).drop("m")
    cold_r = right.where(F.col("m") <= hot_products).drop("m")
    cold = cold_l.join(cold_r, "session_id").where(F.col("item1") < F.col("item2"))

    splits = F.ceil(F.col("m") / F.lit(hot_products)).cast("int")
    hot_l = (left.where(F.col("m") > hot_products)
             .withColumn("salt", F.pmod(F.xxhash64("item1"), splits).cast("int")).drop("m"))
    hot_r = (right.where(F.col("m") > hot_products)
             .withColumn("salt", F.explode(F.sequence(F.lit(0), splits - 1))).drop("m"))
    hot = hot_l.join(hot_r, ["session_id", "salt"]).where(F.col("item1") < F.col("item2")).drop("salt")

    cols = ["session_id", "item1", "item2", (F.col("n1") * F.col("n2")).alias("weight"), "n1", "n2"]
    return cold.select(*cols).unionByName(hot.select(*cols))


def session_item_pairs(logs: DataFrame) -> DataFrame:
    """One ``session_id, item1, item2`` row per pair of purchase rows with item1 < item2."""
    pairs = session_pair_weights(basket_counts(logs)).select("session_id", "item1", "item2", "n1", "n2")
    # one count after the other: their product can be larger than any array
    for count in ("n1", "n2"):
        pairs = pairs.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(count)))).drop("_row")
    return pairs.drop("n1", "n2")


def pair_frequencies(counts: DataFrame, name: str = "frequency") -> DataFrame:
    """``item1, item2, frequency`` summed over sessions (partial sums before the shuffle)."""
    return (session_pair_weights(counts).groupBy("item1", "item2")
            .agg(F.sum("weight").cast("bigint").alias(name)))


def market_basket(logs: DataFrame) -> DataFrame:
    """Pair frequencies over all purchase rows of the log."""
    return pair_frequencies(basket_counts(logs))


def top_pairs(pairs: DataFrame, n: int | None = 20) -> DataFrame:
    """Pairs by frequency descending, then item1, item2; ``n=None`` is the export order."""
    order = [F.desc("frequency"), F.asc("item1"), F.asc("item2")]
    if n is None:
        return pairs.orderBy(*order)
    top = pairs.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "item1", "item2", "frequency")


def both_directions(pairs: DataFrame) -> DataFrame:
    """``product_id, partner_id, frequency``: each unordered pair seen from both members."""
    return pairs.select(
        F.explode(F.array(
            F.struct(F.col("item1").alias("product_id"), F.col("item2").alias("partner_id")),
            F.struct(F.col("item2").alias("product_id"), F.col("item1").alias("partner_id")),
        )).alias("e"), "frequency",
    ).select("e.product_id", "e.partner_id", "frequency")


def bought_with(pairs: DataFrame, k: int = 5) -> DataFrame:
    """Each product's ``k`` most frequent partners, frequency descending then partner id."""
    edges = both_directions(pairs)
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("frequency"), F.asc("partner_id")))
    return (edges.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("product_id", "rank", "partner_id", "frequency"))


def pair_association_rules(logs: DataFrame) -> DataFrame:
    """Confidence and lift of 'bought X, also bought Y' over session baskets.

    Baskets are sets here: repeated purchases in one session count once.
    ``N`` (the number of baskets) is a scalar subquery, computed once.
    """
    baskets = basket_counts(logs, distinct=True)
    both = pair_frequencies(baskets, name="both_sessions")
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    n_baskets = baskets.select("session_id").distinct().agg(F.count(F.lit(1))).scalar()
    directed = both_directions(both.withColumnRenamed("both_sessions", "frequency")).select(
        F.col("product_id").alias("antecedent"), F.col("partner_id").alias("consequent"),
        F.col("frequency").alias("both_sessions"))
    ante = support.select(F.col("product_id").alias("antecedent"), F.col("sessions").alias("ante_sessions"))
    cons = support.select(F.col("product_id").alias("consequent"), F.col("sessions").alias("cons_sessions"))
    confidence = F.col("both_sessions") / F.col("ante_sessions")
    return (directed.join(ante, "antecedent").join(cons, "consequent")
            .select("antecedent", "consequent", "both_sessions",
                    confidence.alias("confidence"),
                    (confidence / (F.col("cons_sessions") / n_baskets)).alias("lift")))
