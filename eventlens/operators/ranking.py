"""Leaderboard: latest score per player, top-n and global ranks.

A write replaces the player's score even when lower, so the current score is
the value of the write with the greatest sequence number. Players sort by score
descending, then player id descending in byte order.

Ranking every player never funnels rows through one task: rows are range
partitioned on the sort key, sorted within each partition, numbered in place,
and each partition adds the row count of the partitions before it. Only that
per-partition count table (one row per partition) is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import checkpointed

ROW_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def current_scores(writes: DataFrame, order_col: str = "seq") -> DataFrame:
    """``player_id, score, last_seq``: the score of each player's latest write."""
    return writes.groupBy("player_id").agg(
        F.max_by("score", order_col).alias("score"), F.max(order_col).alias("last_seq"))


def leaderboard_order() -> list[Column]:
    return [F.desc("score"), F.desc("player_id")]


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based position under ``order`` with no shared ranks, fully distributed."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), ROW_INDEX_BITS)))
    ranged = checkpointed(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", before.alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_row") + 1)
            .drop("_part", "_row", "_offset"))


def full_leaderboard(scores: DataFrame) -> DataFrame:
    """Every player with ``rank`` from 1 in leaderboard order."""
    ranked = global_rank(scores.select("player_id", "score"), leaderboard_order())
    return ranked.select("player_id", F.col("rank").cast("bigint"), "score")


def top_scores(scores: DataFrame, n: int = 10) -> DataFrame:
    """``player_id, score`` of the leaderboard's head; ``n <= 0`` as in :func:`leaderboard`."""
    return leaderboard(scores, top=n).select("player_id", "score")


def leaderboard(scores: DataFrame, top: int = 10) -> DataFrame:
    """The leaderboard's first rows, ranked from 1.

    ``top > 0`` returns the first ``top`` players; ``top == 0`` returns everyone;
    ``top == -k`` returns all but the last ``k``.
    """
    base = scores.select("player_id", "score")
    if top > 0:
        head = base.orderBy(*leaderboard_order()).limit(top)
        rank = F.row_number().over(Window.orderBy(*leaderboard_order()))
        return head.select("player_id", rank.cast("bigint").alias("rank"), "score")
    ranked = full_leaderboard(base)
    if top == 0:
        return ranked
    keep = base.agg(F.count(F.lit(1))).scalar() + F.lit(top)
    return ranked.where(F.col("rank") <= keep)


def player_positions(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """``player_id, position``: players ahead of each requested id, or null if unscored."""
    ranked = full_leaderboard(scores)
    wanted = requests.select("player_id").distinct()
    return (wanted.join(ranked, "player_id", "left")
            .select("player_id", (F.col("rank") - 1).cast("bigint").alias("position")))
