"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows form a tree per group, and the roots of the groups form one more tree above
them. Three neighbouring digests make the digest of their parent, so no task ever
holds more than three of them.

Proofs come from pointer jumping. Every inner node starts with its siblings and a
pointer to its parent. In each round it takes over the siblings and the pointer
of the node that it points to, which doubles the distance, until all nodes point
to the root. Their leaves then add their own siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ranking import global_rank
from eventlens.session import checkpointed

FANOUT = 3
POINTING_ROWS = 81  # nodes that one copy of an ancestor serves in a join


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of some values. Null, an empty text and moved borders all give different digests."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """Digest that a leaf digest gives together with the siblings on its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(
        F.concat(_hex(step["left"]), below, _hex(step["right"])), 256))


def proof_digest(path: Column) -> Column:
    """Hex SHA-256 of all sibling digests of a path, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(
        path, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def prove_rows(rows: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf") -> DataFrame:
    """Rows with the ``subroot`` of their group, the ``root`` of all, and the ``path`` that proves them.

    ``leaf_col`` holds the rows' digests. Leaves of a group ascend by ``id_col``, then
    by digest, and groups ascend by name, nulls first. Repeated rows are leaves of
    their own. The columns of ``rows`` come back as the struct ``row``, so their names
    can't clash. An empty table gives an empty result.
    """
    named = rows.select(F.struct("*").alias("row"), F.col(group_col).alias("tree"), F.col(id_col).alias("id"),
                        F.col(leaf_col).alias("digest"))
    ranked = global_rank(named, [F.asc_nulls_first("tree"), F.asc_nulls_first("id"), F.asc("digest")])
    groups = checkpointed(ranked.groupBy(F.col("tree").alias("of")).agg(
        F.min("rank").alias("start"), F.count("*").alias("n")))
    # a leaf is known by its place among all; a node above it by its level and its first leaf
    leaves = ranked.join(groups, F.col("tree").eqNullSafe(F.col("of"))).select(
        F.col("start").alias("tree"), (F.col("rank") - F.col("start")).alias("place"), "n",
        F.lit(0).alias("level"), F.col("rank").alias("first"), "digest",
        F.struct("row", F.size(F.filter(F.sequence(F.lit(0), F.lit(40)), lambda i: F.pow(F.lit(FANOUT), i) < F.col("n")))
                 .alias("group_steps")).alias("leaf"))
    total, largest = groups.agg(F.sum("n"), F.max("n")).first()
    if not total:
        largest = total = 0
    steps, tops, levels = _grow(leaves, largest, 0)
    tops = global_rank(tops, [F.asc("first")], name="place").withColumn("place", F.col("place") - 1)
    tree_count = groups.count()
    more, tops, levels = _grow(
        tops.withColumn("tree", F.lit(0).cast("bigint")).withColumn("n", F.lit(tree_count).cast("bigint")),
        tree_count, levels)
    top = tops.select("digest").first()
    steps = steps + more
    alone = tops.where("level = 0").select(
        "level", "first", F.lit(None).cast("int").alias("up_level"), F.lit(None).cast("bigint").alias("up_first"),
        F.array().cast("array<struct<left:binary,right:binary>>").alias("path"), "digest", "leaf")
    for step in steps:
        alone = alone.unionByName(step)
    found = _reach_root(alone, levels, total)
    return found.select(
        "leaf.row", fold(F.col("digest"), F.slice("path", F.lit(1), F.col("leaf.group_steps"))).alias("subroot"),
        F.lit(top and top.digest).cast("string").alias("root"), "path")


def _grow(nodes: DataFrame, largest: int, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Build trees upwards: the steps from every node to its parent, the roots, and the highest level."""
    steps, roots = [], nodes.where("n = 1")
    while largest > 1:
        level += 1
        runs = checkpointed(
            nodes.where("n > 1").groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"), "n")
            .agg(F.array_sort(F.collect_list(F.struct("place", "level", "first", "digest", "leaf"))).alias("members"))
            .withColumn("digest", F.sha2(F.array_join("members.digest", ""), 256)))
        first = F.col("members")[0]["first"]
        steps.append(runs.select(first.alias("up_first"), "members.digest", F.posexplode("members").alias("at", "node"))
                     .select("node.level", "node.first", F.lit(level).alias("up_level"), "up_first",
                             F.array(F.struct(_joined(F.lit(1), F.col("at")).alias("left"),
                                              _joined(F.col("at") + 2, F.lit(FANOUT)).alias("right"))).alias("path"),
                             "node.digest", "node.leaf"))
        nodes = runs.select("tree", "place", F.ceil(F.col("n") / FANOUT).alias("n"), F.lit(level).alias("level"),
                            first.alias("first"), "digest", F.lit(None).cast(nodes.schema["leaf"].dataType).alias("leaf"))
        roots = roots.unionByName(nodes.where("n = 1"))
        largest = -(-largest // FANOUT)
    return steps, roots, level


def _joined(start: Column, length: Column) -> Column:
    """Bytes of some of the digests of a run."""
    return F.unhex(F.array_join(F.slice("digest", start, length), ""))


def _reach_root(steps: DataFrame, levels: int, leaves: int) -> DataFrame:
    """The leaves with their whole path to the root."""
    above = checkpointed(steps.where("level > 0").drop("digest", "leaf"))
    reach = 1
    while reach < levels - 1:
        # an ancestor has up to 3 ** reach nodes pointing to it: its copies share them
        copies = min(FANOUT ** reach, leaves) // POINTING_ROWS + 1
        higher = above.where(F.col("level") > reach).select(
            F.col("level").alias("up_level"), F.col("first").alias("up_first"),
            F.col("up_level").alias("next_level"), F.col("up_first").alias("next_first"), F.col("path").alias("more"),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
        above = checkpointed(_continued(above.withColumn("copy", (F.col("first") % copies).cast("int")), higher,
                                        ["up_level", "up_first", "copy"]).drop("copy"))
        reach *= 2
    parents = above.select(
        F.col("level").alias("up_level"), F.col("first").alias("up_first"), F.col("up_level").alias("next_level"),
        F.col("up_first").alias("next_first"), F.col("path").alias("more"))
    return _continued(steps.where("level = 0"), parents, ["up_level", "up_first"])


def _continued(nodes: DataFrame, higher: DataFrame, keys: list[str]) -> DataFrame:
    """Nodes that go on from where they point to; those that point to the root stay as they are."""
    return (nodes.join(higher, keys, "left")
            .withColumn("path", F.concat("path", F.coalesce("more", F.array().cast(nodes.schema["path"].dataType))))
            .withColumn("up_level", F.coalesce("next_level", "up_level"))
            .withColumn("up_first", F.coalesce("next_first", "up_first"))
            .drop("next_level", "next_first", "more"))
