"""Interleaving sources by target weights: every block of rows has a release time and a deadline.

Rows of a source are cut into blocks. Block k of a source with share p may take
its place from k / p on and has to by (k + 1) / p. At every place the released
block with the earliest deadline comes next. The shares add up to one, so no
deadline is missed, and a source is never a whole block away from its share.

Weights are whole parts of a cycle. At its end every source has exactly its
share, so one cycle tells the places of all blocks, however many there are.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import floor, isclose, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CYCLE = 2 ** 20          # places of a cycle, and so the parts that weights are rounded to
BLOCK_ROWS = 16
ROWS_PER_SLICE = 10_000  # rows of a source that are numbered together


def whole_parts(weights: dict, cycle: int = CYCLE) -> dict:
    """Positive weights as whole numbers, at least 1 each, in the same proportions.

    Weights such as 5, 0.25 or 1/3 keep their exact proportions if whole numbers
    with a sum up to ``cycle`` can tell them. Others are rounded so that they add up
    to ``cycle``, or to twice the number of sources if that is more.
    """
    weights = {source: w for source, w in weights.items() if w > 0}
    total, unit = sum(weights.values()), 1
    fractions = {source: Fraction(w).limit_denominator(cycle) for source, w in weights.items()}
    for fraction in fractions.values():
        unit = min(lcm(unit, fraction.denominator), cycle + 1)
    whole = {source: int(fraction * unit) for source, fraction in fractions.items()}
    close = all(isclose(fractions[source], w, rel_tol=1e-12) for source, w in weights.items())
    if close and unit <= cycle and sum(whole.values()) <= cycle:
        return whole
    # every source has one part; the rest is dealt by what its weight lacks, the largest remainders rounded up
    cycle = max(cycle, 2 * len(weights))
    exact = {source: w / total * cycle for source, w in weights.items()}
    parts = {source: max(1, floor(x)) for source, x in exact.items()}
    spare = cycle - sum(parts.values())
    if spare >= 0:
        for source in sorted(exact, key=lambda s: (parts[s] - exact[s], str(s)))[:spare]:
            parts[source] += 1
    else:
        # the parts that very light sources got beyond their weight come from the heaviest ones
        heap = [(-n, str(source), source) for source, n in parts.items()]
        heapq.heapify(heap)
        for _ in range(-spare):
            n, name, source = heapq.heappop(heap)
            parts[source] -= 1
            heapq.heappush(heap, (n + 1, name, source))
    return parts


def block_places(parts: list[int], places: int) -> tuple[np.ndarray, np.ndarray]:
    """Source number and block number at each of the first ``places`` of a cycle, by earliest deadline."""
    cycle = sum(parts)
    places = min(places, cycle)
    ready = [(-(-cycle // n), number, 0) for number, n in enumerate(parts)]
    heapq.heapify(ready)
    released: dict[int, list[tuple[int, int, int]]] = {}
    sources, blocks = np.empty(places, np.int32), np.empty(places, np.int32)
    for place in range(places):
        for block in released.pop(place, ()):
            heapq.heappush(ready, block)
        _, number, k = heapq.heappop(ready)
        sources[place], blocks[place] = number, k
        k, n = k + 1, parts[number]
        if k < n:
            release = max(place + 1, k * cycle // n)
            released.setdefault(release, []).append((-(-(k + 1) * cycle // n), number, k))
    return sources, blocks


def _slices(rows: str) -> Column:
    return F.ceil(F.col(rows) / F.lit(ROWS_PER_SLICE)).cast("bigint")


def mix_sources(documents: DataFrame, weights: dict | None = None, source_col: str = "source",
                id_col: str = "doc_id", position_col: str = "position",
                block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """``documents`` with a number to sort by, which interleaves the sources by weight.

    Without ``weights``, a source weighs as the square root of its rows, so small
    sources come up more often than in the corpus. While all sources last, each
    is less than one block away from its share of the places, as rounded by
    :func:`whole_parts`; a source that has run out leaves its places empty, and the
    others keep their proportions. Within a source, rows come in an order drawn
    from ``seed`` and the id.

    No row is lost or repeated. A null source counts as a source of its own, keyed
    None in ``weights``. Rows of sources without a positive weight come after all
    others. Equal rows get numbers of their own. A column that is named as
    ``position_col`` already is replaced. The sources, their counts and one cycle
    are made on the driver, not their rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                            F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    counts = {r["source"]: r["rows"] for r in rows.groupBy("source").agg(F.count("*").alias("rows")).collect()}
    weights = {s: n ** 0.5 for s, n in counts.items()} if weights is None else weights
    parts = whole_parts({s: weights.get(s) or 0 for s in sorted(counts, key=str)})
    cycle, number = sum(parts.values()), {s: i for i, s in enumerate(parts)}
    kind = documents.schema[source_col].dataType.simpleString()
    plan = spark.createDataFrame([(s, counts[s], number.get(s), parts.get(s)) for s in counts],
                                 f"of {kind}, rows bigint, number int, part bigint")
    # no place is needed beyond the deadline of any source's last block
    needed = max((-(-(-(-counts[s] // block_rows)) * cycle // n) for s, n in parts.items()), default=0)
    taken, block = block_places(list(parts.values()), needed)
    places = spark.createDataFrame(pa.table({
        "number_": pa.array(taken, pa.int32()), "block_": pa.array(block, pa.int64()),
        "place": pa.array(np.arange(len(taken)), pa.int64())}))

    # a source is numbered slice by slice, so that none has to fit in one task
    same = F.col("source").eqNullSafe(F.col("of"))
    sliced = (rows.join(plan, same)
              .withColumn("slice", F.pmod(F.col("draw"), _slices("rows"))).drop("of", "rows"))
    sizes = sliced.groupBy("source", "slice").agg(F.count("*").alias("size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("source").alias("source_"), F.col("slice").alias("slice_"),
                          F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    in_slice = F.row_number().over(Window.partitionBy("source", "slice").orderBy("draw"))
    numbered = (sliced.withColumn("in_slice", in_slice)
                .join(starts, F.col("source").eqNullSafe(F.col("source_")) & (F.col("slice") == F.col("slice_")))
                .withColumn("nth", F.col("start") + F.col("in_slice") - 1)
                .withColumn("block", F.expr(f"nth div {block_rows}")))
    # a cycle has a bounded number of places, three numbers each
    placed = numbered.join(F.broadcast(places), (F.col("number") == F.col("number_"))
                           & (F.col("block") % F.col("part") == F.col("block_")), "left")
    place = F.expr(f"block div part * {cycle} + place")
    position = (F.when(F.col("part").isNotNull(), place * block_rows + F.col("nth") % block_rows)
                .otherwise(F.lit(2 ** 62) + F.col("nth")).cast("bigint"))
    kept = [F.col("row").getField(c).alias(c) for c in documents.columns if c.lower() != position_col.lower()]
    return placed.select(*kept, position.alias(position_col))
