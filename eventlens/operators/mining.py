"""Basket mining: approximate reach and top pairs, product clusters, frequent itemsets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.category import category_of
from eventlens.operators.basket import basket_counts, pair_frequencies
from eventlens.session import checkpointed


def approx_category_reach(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per category (HyperLogLog++, ``rsd`` relative error)."""
    rows = logs.where(F.col("user_id").isNotNull()).select(
        category_of(F.col("product_metadata")).alias("category"), "user_id")
    return rows.groupBy("category").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_top_pairs(logs: DataFrame, k: int = 20, probe: int = 300) -> DataFrame:
    """The ``k`` most frequent bought-together pairs without counting every pair.

    A product's pairs cannot be more frequent than its purchases times the
    largest purchase count of the same session, summed over sessions. The pairs
    among the ``probe`` products with the largest such bound are counted first;
    the frequency of the k-th of them is a floor, and products whose bound lies
    below it are left out. The frequencies are exact, whatever ``probe`` is.
    """
    counts = checkpointed(basket_counts(logs))
    peaks = counts.groupBy("session_id").agg(F.max("n").alias("peak"))
    bounds = checkpointed(counts.join(peaks, "session_id").groupBy("product_id")
                          .agg(F.sum(F.col("n") * F.col("peak")).alias("bound")))
    order = [F.desc("frequency"), F.asc("item1"), F.asc("item2")]
    probed = bounds.orderBy(F.desc("bound"), "product_id").limit(probe).select("product_id")
    found = pair_frequencies(counts.join(F.broadcast(probed), "product_id")).orderBy(*order).limit(k)
    size, least = found.agg(F.count(F.lit(1)), F.min("frequency")).first()
    kept = bounds.where(F.col("bound") >= (least if size == k else 0)).select("product_id")
    top = pair_frequencies(counts.join(kept, "product_id", "left_semi")).orderBy(*order).limit(k)
    return top.select("item1", "item2", F.col("frequency").cast("double").alias("frequency_estimate"))


def co_purchase_components(pairs: DataFrame, min_frequency: int = 2) -> DataFrame:
    """Connected clusters of products linked by pairs bought together often enough.

    Minimum-label propagation: every node takes the smallest label among itself
    and its neighbours, then jumps to its label's label, which halves path
    lengths each round. Labels only decrease, so the loop ends when a round
    changes nothing; each round's labels are checkpointed to the shared folder
    to keep the plan short. ``component_id`` is the smallest product id in the
    cluster.
    """
    strong = pairs.where(F.col("frequency") >= min_frequency)
    edges = checkpointed(strong.select(F.col("item1").alias("src"), F.col("item2").alias("dst")).unionByName(
        strong.select(F.col("item2").alias("src"), F.col("item1").alias("dst"))))
    labels = checkpointed(edges.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    changed = 1
    while changed:
        offers = edges.join(labels.withColumnRenamed("node", "dst"), "dst") \
            .select(F.col("src").alias("node"), "label").unionByName(labels)
        nearest = offers.groupBy("node").agg(F.min("label").alias("label"))
        hop = nearest.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = nearest.join(hop, "label").select("node", F.least("label", "hop").alias("label"))
        new = checkpointed(jumped)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("product_id"), F.col("label").alias("component_id"), "component_size")


def min_support_count(n_baskets: int, share: float = 0.002, floor: int = 2) -> int:
    return max(floor, math.ceil(share * n_baskets - 1e-9))


def frequent_itemsets(logs: DataFrame, share: float = 0.002, floor: int = 2) -> DataFrame:
    """Every product set held by at least ``max(floor, ceil(share * N))`` session baskets.

    Uses Spark ML's parallel FP-growth on the distinct products of each
    session's purchases. ``items`` is sorted ascending; ``support`` is the
    number of baskets holding all of them.
    """
    from pyspark.ml.fpm import FPGrowth

    held = basket_counts(logs, distinct=True)
    n = held.select("session_id").distinct().count()
    if n == 0:
        return logs.sparkSession.createDataFrame([], "items array<string>, size int, support bigint")
    need = min_support_count(n, share, floor)
    # products below the threshold are in no frequent set
    common = held.groupBy("product_id").count().where(F.col("count") >= need).select("product_id")
    baskets = checkpointed(held.join(common, "product_id", "left_semi").groupBy("session_id")
                           .agg(F.collect_list("product_id").alias("items")))
    kept = baskets.count()
    if kept == 0:
        return logs.sparkSession.createDataFrame([], "items array<string>, size int, support bigint")
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / kept, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.where(F.col("freq") >= need)
    return sets.select(F.array_sort("items").alias("items"), F.size("items").alias("size"),
                       F.col("freq").cast("bigint").alias("support"))
