"""Shop log streams: category counts, user affinity and bought-together pairs.

Counts and affinity use Spark's streaming aggregation: its state store keeps
the running value per key, update mode emits only keys changed in the batch,
and each batch writes a new version of a keyed table. No watermark is set, so
every row counts however late it arrives; state holds one row per key.

Pairs need per-session memory: a session's purchases may arrive in different
micro-batches. ``applyInPandasWithState`` keeps, per session, how often each
product was bought so far and emits only the pair increments the new rows
create; each batch adds those increments to the pair table. Sessions are kept in
buckets, since a call for each of very many small sessions costs far more than
its pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.functions.category import category_of, is_known
from eventlens.functions.weights import event_weight
from eventlens.operators.basket import purchase_items
from eventlens.sources import keyed_tables
from eventlens.session import ship_by_value
from eventlens.streaming.runner import start

ship_by_value(__name__)

PAIR_DELTA_SCHEMA = "item1 string, item2 string, frequency bigint"
SESSION_STATE_SCHEMA = "sessions array<string>, products array<array<string>>, counts array<array<bigint>>"
# Sessions are dealt into so many buckets; a batch rewrites the state of those it touches.
SESSION_BUCKETS = 2 ** 16
# Upper bound on (new product, product) cells handled at once for one session.
PAIR_SLICE_CELLS = 2_000_000
# Sessions with at most this many (new product, product) cells take the dictionary path.
SMALL_SESSION_CELLS = 4_096


def category_counts_stream(events: DataFrame, table: str, checkpoint: str, **trigger):
    """Keep ``category, count`` current in the keyed table at ``table``."""
    counts = (events.select(category_of(F.col("product_metadata")).alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("count")))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: keyed_tables.upsert_version(df, table, ["category"], bid))
    return start(writer, checkpoint, **trigger)


def user_affinity_stream(events: DataFrame, table: str, checkpoint: str, **trigger):
    """Keep ``user_id, category, affinity_score`` current; changed scores are upserted."""
    rows = events.select(
        "user_id", category_of(F.col("product_metadata")).alias("category"),
        event_weight(F.col("event_type")).alias("weight"),
    ).where(is_known(F.col("category")))
    scores = rows.groupBy("user_id", "category").agg(F.sum("weight").cast("bigint").alias("affinity_score"))
    writer = scores.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: keyed_tables.upsert_version(df, table, ["user_id", "category"], bid))
    return start(writer, checkpoint, **trigger)


def _session_pair_increments(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Pair increments created by the new purchases of one bucket of sessions."""
    rows: Counter = Counter()  # for the few rows of most buckets much faster than value_counts
    for batch in batches:
        rows.update(zip(batch["session_id"].tolist(), batch["product_id"].tolist()))
    fresh: dict[str, dict[str, int]] = {}
    for (session, product), n in rows.items():
        fresh.setdefault(session, {})[product] = n
    bought = {}
    if state.exists:
        sessions, products, counts = state.get
        bought = {s: dict(zip(p, n)) for s, p, n in zip(sessions, products, counts)}
    inc: Counter = Counter()
    for session, new in fresh.items():
        old = bought.get(session, {})
        total = dict(old)
        for product, n in new.items():
            total[product] = total.get(product, 0) + n
        bought[session] = total
        if len(new) * len(total) <= SMALL_SESSION_CELLS:
            _add_small_session(inc, old, new)
        else:
            yield from _large_session(old, new, total)
    state.update((list(bought), [list(t) for t in bought.values()], [list(t.values()) for t in bought.values()]))
    if inc:
        first, second = zip(*inc)
        yield pd.DataFrame({"item1": first, "item2": second,
                            "frequency": np.fromiter(inc.values(), dtype=np.int64, count=len(inc))})


def _add_small_session(inc: Counter, old: dict[str, int], new: dict[str, int]) -> None:
    """Add one session's increments to ``inc``.

    With old counts ``o`` and new counts ``d`` per product, the pair {p, q}
    grows by ``d_p*o_q + o_p*d_q + d_p*d_q``. Seen from each new product p
    towards every other product q, ``d_p*o_q`` covers the first two terms and
    ``d_p*d_q`` is taken only when p < q.
    """
    for p, d in new.items():
        for q, o in old.items():
            if q != p:
                inc[(p, q) if p < q else (q, p)] += d * o
        for q, dq in new.items():
            if p < q:
                inc[(p, q)] += d * dq


def _large_session(old: dict[str, int], new: dict[str, int], total: dict[str, int]) -> Iterator[pd.DataFrame]:
    """The same increments in numpy slices, so that a big session never builds one huge frame."""
    names = np.array(sorted(total), dtype=object)
    o = np.array([old.get(n, 0) for n in names], dtype=np.int64)
    d = np.array([new.get(n, 0) for n in names], dtype=np.int64)
    fresh = np.flatnonzero(d)
    width = len(names)
    step = max(1, PAIR_SLICE_CELLS // width)
    cols = np.arange(width)
    for lo in range(0, len(fresh), step):
        a = np.repeat(fresh[lo:lo + step], width)
        b = np.tile(cols, len(fresh[lo:lo + step]))
        inc_v = d[a] * o[b] + np.where(a < b, d[a] * d[b], 0)
        keep = (a != b) & (inc_v > 0)
        a, b, inc_v = a[keep], b[keep], inc_v[keep]
        first, second = np.minimum(a, b), np.maximum(a, b)
        if len(inc_v):
            yield pd.DataFrame({"item1": names[first], "item2": names[second], "frequency": inc_v})


def market_basket_stream(events: DataFrame, table: str, checkpoint: str, **trigger):
    """Keep ``item1, item2, frequency`` current while purchases stream in."""
    items = purchase_items(events).where(F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
    bucket = F.pmod(F.xxhash64("session_id"), F.lit(SESSION_BUCKETS))
    increments = items.withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _session_pair_increments, PAIR_DELTA_SCHEMA, SESSION_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    writer = increments.writeStream.outputMode("append").foreachBatch(
        lambda df, bid: keyed_tables.add_version(
            df.groupBy("item1", "item2").agg(F.sum("frequency").cast("bigint").alias("frequency")),
            table, ["item1", "item2"], ["frequency"], bid))
    return start(writer, checkpoint, **trigger)
