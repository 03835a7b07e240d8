"""Connected components of a link table, by alternating star contractions.

Every round deals the links out three times. The links of one node are sorted
into one task, which spills them to disk where they are very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    ``links`` has two bigint columns ``a`` and ``b``. Null ends and links from a
    node to itself add nothing. Without links the result is empty.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct())
    state = None
    while state != (state := _digest(edges)):
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        # each node hands its larger neighbours to its smallest one ...
        smallest = F.min(F.least("node", "other")).over(Window.partitionBy("node"))
        large = both.select("node", "other", smallest.alias("low")).where("other > node").select(F.col("other").alias("high"), "low")
        # ... then its smaller neighbours and itself
        lowest = F.min("low").over(Window.partitionBy("high"))
        edges = checkpointed(
            large.select(F.array("high", "low").alias("ends"), lowest.alias("low"))
            .select(F.explode("ends").alias("high"), "low").where("high <> low").distinct())
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
