"""Approximate nearest neighbours by inner product: a forest of sorted hash strings.

Every tree rotates the vectors at random and writes down, symbol by symbol, the
axis that a rotated vector is closest to. Vectors that start with the same
symbols lie in similar directions. The rows are dealt to shards; each shard holds
one sorted array of strings per tree. A query descends in all trees at once, one
symbol at a time, as long as enough rows share its prefixes. These are compared
exactly. Strings are only written as far as some query descends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import checkpointed, ship_by_value

TREES = 64
SYMBOLS = 6               # length of the strings; a symbol takes up to ten bits
CANDIDATES = 0.25         # share of a shard, counted once per tree, below which the descent stops
LEAST_CANDIDATES = 2_048  # the same in rows, for small shards
SHARD_ROWS = 16_384
QUERY_BLOCK = 50_000


def _usable(vector: Column) -> Column:
    return (vector.isNotNull() & F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _rotations(size: int, trees: int, symbols: int, at: int, seed: int) -> Iterator[np.ndarray]:
    """Per tree, the random rotation that gives the symbol at one place of its strings."""
    rng = np.random.default_rng(seed)
    for _ in range(trees):
        yield np.linalg.qr([rng.standard_normal((size, size)) for _ in range(symbols)][at])[0]


def _symbols(unit: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The axis that each rotated unit vector is closest to; both directions of an axis count."""
    turned = unit @ rotation
    axis = np.abs(turned).argmax(axis=1)
    return (2 * axis + (turned[np.arange(len(unit)), axis] < 0)).astype(np.uint64)


def _raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more axis, among which the largest inner product is the smallest angle."""
    scaled = vectors / longest
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))[:, None]])


def search_shard(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 longest: float, trees: int = TREES, share: float = CANDIDATES,
                 seed: int = 7) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every query, the ids and scores of its ``k`` nearest rows among those the forest leads to."""
    size = rows.shape[1]
    bits = int(2 * size + 1).bit_length()
    depth = min(SYMBOLS, 63 // bits)
    norms = np.linalg.norm(queries, axis=1)
    unit, asked = _raised(rows, longest), np.hstack([queries / norms[:, None], np.zeros((len(queries), 1))])
    # per tree the strings in order; per length and tree the rows in that order
    own = [np.zeros(len(rows), np.uint64)] * trees
    orders = [[np.arange(len(rows))] * trees]
    wanted = np.zeros((trees, len(queries)), np.uint64)
    # the length of each query's prefix, and where the rows that share it begin and end
    starts, stops = np.zeros(wanted.shape, np.int64), np.full(wanted.shape, len(rows))
    lengths, active = np.zeros(len(queries), np.int64), np.arange(len(queries))
    for at in range(depth):
        orders.append([])
        first, last = np.empty((2, trees, len(active)), np.int64)
        for tree, rotation in enumerate(_rotations(size + 1, trees, depth, at, seed)):
            # only rows that share all symbols so far can share one more
            near = np.isin(own[tree], wanted[tree, active])
            order = orders[at][tree][near]
            strings = own[tree][near] << np.uint64(bits) | _symbols(unit[order], rotation)
            asked_for = wanted[tree, active] << np.uint64(bits) | _symbols(asked[active], rotation)
            by_string = strings.argsort(kind="stable")
            own[tree], wanted[tree, active] = strings[by_string], asked_for
            orders[-1].append(order[by_string])
            first[tree], last[tree] = (np.searchsorted(own[tree], asked_for, side) for side in ("left", "right"))
        enough = (last - first).sum(axis=0) >= max(share * len(rows), LEAST_CANDIDATES, 4 * k)
        active = active[enough]
        if not len(active):
            break
        starts[:, active], stops[:, active], lengths[active] = first[:, enough], last[:, enough], at + 1
    # more than two ways to add up an inner product can differ by
    slack = 4 * size * np.finfo(float).eps * longest * norms + np.finfo(float).tiny
    for q, query in enumerate(queries):
        seen = np.full(len(rows), lengths[q] == 0)
        if lengths[q]:
            for order, start, stop in zip(orders[lengths[q]], starts[:, q], stops[:, q], strict=True):
                seen[order[start:stop]] = True
        met = (seen & (ids != query_ids[q])).nonzero()[0]
        if len(met) > k:
            rough = rows[met] @ query
            met = met[~(rough < np.partition(rough, -k)[-k] - slack[q])]
        # row by row, so that equal vectors get equal scores
        scores = (rows[met] * query).sum(axis=1)
        best = np.lexsort((ids[met], -scores))[:k]
        yield int(query_ids[q]), ids[met][best], scores[best]


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", trees: int = TREES,
                       share: float = CANDIDATES) -> DataFrame:
    """The ``k`` nearest rows of every query: ``query_id, rank, vec_id, score``.

    The score is the inner product in double precision; ties go to the smaller id.
    A row with the query's own id is not its neighbour. Vectors that are null,
    zero, hold null or non-finite components or differ in length from most others
    take no part. Of rows that share an id, the smallest vector counts.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("bigint").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & _usable(F.col("vector")))
                .groupBy("id").agg(F.min("vector").alias("vector")))

    found = checkpointed(clean(rows))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    lengths = (found.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.max(norm).alias("norm"))
               .orderBy(F.desc("rows"), "size").limit(1).collect())
    size, count, longest = lengths[0] if lengths else (0, 0, 1.0)
    asked = clean(queries).where(F.size("vector") == size)
    shards, blocks = -(-count // SHARD_ROWS) or 1, -(-asked.count() // QUERY_BLOCK) or 1

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        asked_by, ids, scores = zip(*search_shard(
            own["id"].to_numpy(), np.stack(own["vector"]), wanted["id"].to_numpy(), np.stack(wanted["vector"]),
            k, longest, trees, share), strict=True)
        return pd.DataFrame({"query_id": np.repeat(asked_by, [len(x) for x in ids]), "vec_id": np.concatenate(ids),
                             "score": np.concatenate(scores)})

    # every block of queries meets every shard once
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = found.where(F.size("vector") == size).select(
        "id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    sent = asked.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                        every(shards).alias("shard"))
    near = (dealt.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block"))
            .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


ship_by_value(__name__)
