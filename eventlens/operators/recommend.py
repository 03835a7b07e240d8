"""Products to recommend for a cart, looked up among each product's usual partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.basket import bought_with


def partner_lists(pairs: DataFrame, k: int = 5) -> DataFrame:
    """``product_id, partners``: each product's ``k`` most frequent partners, best first.

    One row per product keeps the table as small as the catalogue, so a lookup of
    many carts can send the table to the carts instead of shuffling both.
    """
    ranked = F.array_sort(F.collect_list(F.struct("rank", "partner_id", "frequency")))
    return bought_with(pairs, k).groupBy("product_id").agg(ranked.alias("partners"))


def recommend_for_carts(logs: DataFrame, partners: DataFrame, k: int = 5) -> DataFrame:
    """``session_id, rank, product_id, score``: up to ``k`` products per session that carted something.

    Candidates are the partners of the carted products, without what the session
    carted or bought itself. A candidate's score sums its pair frequencies with the
    carted products. Ties go to the smaller product.
    """
    chosen = (logs.where(F.col("event_type").isin("cart", "purchase")
                         & F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("session_id", "product_id").agg(F.bool_or(F.col("event_type") == "cart").alias("carted")))
    scores = (chosen.where("carted").join(partners, "product_id")
              .select("session_id", F.explode("partners").alias("partner"))
              .groupBy("session_id", F.col("partner.partner_id").alias("product_id"))
              .agg(F.sum("partner.frequency").cast("bigint").alias("score")))
    rank = F.row_number().over(Window.partitionBy("session_id").orderBy(F.desc("score"), "product_id"))
    return (scores.join(chosen, ["session_id", "product_id"], "left_anti")
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("session_id", "rank", "product_id", "score"))
