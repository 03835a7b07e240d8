"""Near-duplicate documents: a grouped prefix join on the Jaccard similarity of word shingles.

Two sets as similar as asked must share a shingle among the rarest few of each.

Only the classes of linked documents are wanted, so a bucket of m documents that
share a shingle is first compared with a few of them, which takes a few times m
pairs. Pairs inside a class found that way cannot change the result. All other
pairs follow, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.session import checkpointed, ship_by_value

BITS = 256  # length of the parity sketch of a set
SKETCH = [f"sketch{i}" for i in range(BITS // 64)]
HUBS = 4  # with so many of its sets a bucket is compared before all pairs between classes
EARLIER = 6  # shingles that a set tells of those by which it was found before


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words in a text.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    A text with fewer words is one run; without words the set is empty.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - width + 1 + i])
    return np.unique(runs.view(np.int64))


def _set_id(shingles: np.ndarray) -> int:
    return int(_mixed(shingles.view(np.uint64) + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))


def _spare(size: np.ndarray, percent: int) -> np.ndarray:
    """One more than the shingles that a set of this size may have for itself in a link."""
    return size + (-percent * size) // 100 + 1


def _signatures(documents: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Per document: its id, the size, identity and sketch of its set, and the region to search.

    Of the smallest ``_spare(size)`` hashes of a set, a similar set has at least
    one. The region is about twice as long, ``reach``; regions of similar sets have
    ``_spare`` of the smaller size in common, which is at least ``shared``.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"]]
            sizes = np.array([len(s) for s in sets])
            least = -(-percent * sizes // 100)  # the smallest set that can link
            parity = np.array([np.packbits(np.bincount(s & (BITS - 1), minlength=BITS) & 1) for s in sets])
            reach = np.minimum(2 * _spare(sizes, percent) - 1, sizes)
            yield pd.DataFrame({
                "id": batch["id"], "version": batch["version"], "size": sizes, "set_id": [_set_id(s) for s in sets],
                "shared": _spare(least, percent), "reach": reach,
                "region": [s[:k] for s, k in zip(sets, reach, strict=True)],
                **dict(zip(SKETCH, parity.reshape(-1, BITS // 8).view(np.int64).T, strict=True))})

    text = F.col(text_col)
    source = documents.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    schema = (f"id {source.schema['id'].dataType.simpleString()}, version bigint, size bigint, set_id bigint, shared bigint, "
              f"reach bigint, region array<bigint>, " + ", ".join(f"{name} bigint" for name in SKETCH))
    return source.mapInPandas(rows, schema)


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Bounds that hold for every linked pair: on the sizes, and on the bits that differ."""
    differ = sum((F.bit_count(a[s].bitwiseXOR(b[s])) for s in SKETCH), F.lit(0))
    return ((100 * F.least(a["size"], b["size"]) >= percent * F.greatest(a["size"], b["size"]))
            & (differ * (100 + percent) <= (100 - percent) * (a["size"] + b["size"])))


def _rare_prefixes(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id, own, prefix, apart``: the shingles by which each set can be found.

    Regions of similar sets have at least ``shared`` shingles in common. With the
    rarest first, one of those comes before the last ``shared - 1`` of either
    region. Shingles that only one set has come first of all and match nothing,
    so they are left out. ``apart`` is their share: a text that others were made
    from by edits has fewer of them than its edited copies.
    """
    # a window deals the shingles once; a join with their counts would do so twice
    holders = Window.partitionBy("shingle")
    found = (regions.select("set_id", F.explode("region").alias("shingle"))
             .select("set_id", "shingle", F.count("*").over(holders).alias("documents"),
                     F.min("set_id").over(holders).alias("first"), F.max("set_id").over(holders).alias("last"))
             .where("first <> last").groupBy("set_id")
             .agg(F.sort_array(F.collect_set(F.struct("documents", "shingle"))).alias("found")))
    room = F.size("found") - F.col("shared") + 1
    return (sets.join(found, "set_id").where(room > 0)
            .select("set_id", F.struct("set_id", "size", *SKETCH).alias("own"),
                    F.slice("found.shingle", F.lit(1), room.cast("int")).alias("prefix"),
                    (1 - F.size("found") / F.col("reach")).alias("apart")))


def _whole_sets(wanted: DataFrame, documents: DataFrame, signatures: DataFrame, id_col: str, text_col: str,
                width: int) -> DataFrame:
    """``set_id, shingles`` for the set ids in ``wanted``."""
    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"]]
            right = np.array([_set_id(s) for s in sets], np.int64) == batch["set_id"].to_numpy()
            yield pd.DataFrame({"set_id": batch["set_id"], "shingles": sets})[right]

    holders = signatures.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min(F.struct("id")).alias("of"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # where several rows share an id, only those with the wanted set count
    return (texts.join(holders, F.col("id").eqNullSafe(F.col("of.id"))).select("set_id", "text")
            .mapInPandas(sets_of, "set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"]))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of set ids whose whole sets are as similar as asked."""
    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (both.withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common")))
            .select("a", "b"))


def _classes(documents: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Per row: ``id, version, size, component``; rows of linked documents have the same component."""
    # the regions are worked out twice: stored, they would take more room than all the rest
    regions = _signatures(documents, id_col, text_col, width, percent)
    signatures = checkpointed(regions.drop("region"))
    prefixes = checkpointed(_rare_prefixes(
        regions, signatures.where("size > 0").drop("id", "version").dropDuplicates(["set_id"])))
    sets = checkpointed(_whole_sets(prefixes, documents, signatures, id_col, text_col, width))

    links = checkpointed(_verified(_pairs_with_hubs(prefixes, percent), sets, percent))
    found = connected_components(links)
    rest = _verified(_pairs_between_classes(_mixed_buckets(prefixes, found), percent), sets, percent)
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))

    return (signatures.select("id", "version", "size", "set_id")
            .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("id", "version", "size", F.coalesce("component", "set_id").alias("component")))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _pairs_with_hubs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set with the few of its bucket that have most in common with others."""
    # each hub comes from its own part of the sets; similar buckets choose the same ones
    part = F.pmod(F.xxhash64("own.set_id"), F.lit(HUBS))
    bucket = Window.partitionBy("shingle")
    hubs = F.array(*(F.min(F.when(part == i, F.struct("apart", "own"))).over(bucket) for i in range(HUBS)))
    near = F.filter("hubs", lambda hub: (hub["own"]["set_id"] != F.col("own.set_id")) & _may_link(hub["own"], F.col("own"), percent))
    return (prefixes.select(F.explode("prefix").alias("shingle"), "apart", "own").select("own", hubs.alias("hubs"))
            .select("own.set_id", F.explode(near).alias("hub")).select(*_pair("set_id", "hub.own.set_id")).distinct())


def _mixed_buckets(prefixes: DataFrame, found: DataFrame) -> DataFrame:
    """``shingle, earlier, component, main, own``: the sets of every shingle that sets of several classes share.

    ``main`` is the class with most sets there, ``earlier`` the shingles just before this one in the set's prefix.
    """
    places = F.transform("prefix", lambda shingle, i: F.struct(
        shingle.alias("shingle"), F.slice("prefix", F.greatest(i - EARLIER, F.lit(0)) + 1, F.least(i, F.lit(EARLIER))).alias("earlier")))
    bucket = Window.partitionBy("shingle")
    return checkpointed(
        prefixes.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(F.inline(places), F.coalesce("component", "set_id").alias("component"), "own")
        .select("*", F.mode("component").over(bucket).alias("main"), F.min("component").over(bucket).alias("first"),
                F.max("component").over(bucket).alias("last"))
        .where("first <> last").drop("first", "last"))


def _pairs_between_classes(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs of a bucket whose classes differ.

    Long texts meet in hundreds of buckets. All prefixes have the same order, so two
    sets with a common shingle just before this one have met there, or earlier still.
    """
    left, right = entries.where("component <> main").alias("l"), entries.alias("r")
    return (left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.component") != F.col("r.component"))
                      & ((F.col("r.component") == F.col("r.main")) | (F.col("l.own.set_id") < F.col("r.own.set_id")))
                      & _may_link(F.col("l.own"), F.col("r.own"), percent)
                      & ~F.arrays_overlap("l.earlier", "r.earlier"))
            .select(*_pair("l.own.set_id", "r.own.set_id")).distinct())


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id``.

    Two documents link when their sets of ``width``-word shingles have at least
    ``percent`` hundredths of their union in common (50 or more). ``component_id``
    is the smallest id that links lead to, the document's own included. Documents
    without words have an empty set and link with nothing. Rows that share an id
    are compared as separate documents; a null id never names a component that
    holds another id.
    """
    rows = _classes(documents, id_col, text_col, width, percent)
    smallest = rows.where("size > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return (rows.join(smallest, "component", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id")))


def keep_one_per_class(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each class of :func:`near_duplicates`, the one with the smallest id.

    A null id counts as the smallest. Documents without words are in no class and
    stay. Rows that agree in id and text are one document and are kept once.
    """
    rows = checkpointed(_classes(documents, id_col, text_col, width, percent).where("size > 0"))
    first = rows.groupBy("component").agg(F.min(F.struct("id", "version")).alias("first"))
    later = (rows.join(first, "component").where(~F.struct("id", "version").eqNullSafe(F.col("first")))
             .select(F.xxhash64("id").alias("id"), "version").distinct())
    # hashes have no nulls, so that the texts are shuffled once for both steps
    keyed = documents.select(F.xxhash64(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                             F.struct("*").alias("row"))
    return keyed.join(later, ["id", "version"], "left_anti").dropDuplicates(["id", "version"]).select("row.*")


ship_by_value(__name__)
