"""Steps of a session: funnel per category, times between steps, and usual paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.category import category_of

FUNNEL_STEPS = ["view", "cart", "purchase"]


def category_funnel(logs: DataFrame) -> DataFrame:
    """``category, view_sessions, cart_sessions, purchase_sessions``.

    Distinct (category, step, session) triples are formed first, with a
    partial aggregate, and counted per category afterwards; this avoids three
    separate distinct aggregates. Rows of other event types keep their category
    in the output with zero counts.
    """
    et = F.col("event_type")
    counted = et.isin(*FUNNEL_STEPS) & F.col("session_id").isNotNull()
    triples = logs.select(
        category_of(F.col("product_metadata")).alias("category"),
        F.when(counted, et).alias("step"),
        F.when(counted, F.col("session_id")).alias("session_id"),
    ).distinct()
    aggs = [F.count_if(F.col("step") == s).cast("bigint").alias(f"{s}_sessions") for s in FUNNEL_STEPS]
    return triples.groupBy("category").agg(*aggs)


def session_funnel_timing(logs: DataFrame) -> DataFrame:
    """Per session: first view, cart and purchase times and the seconds between them.

    Event types count only when exactly ``view``, ``cart`` or ``purchase``.
    The gaps are null when a step is missing or came before the earlier step
    (a purchase without a prior cart is not a cart-to-purchase gap).
    A per-session minimum aggregates map-side, so a very long session costs one
    partial row per task before the shuffle.
    """
    et = F.col("event_type")
    firsts = (logs.where(F.col("session_id").isNotNull())
              .groupBy("session_id").agg(*[F.min(F.when(et == s, F.col("timestamp"))).alias(f"first_{s}")
                                           for s in FUNNEL_STEPS]))

    def gap(a: str, b: str):
        secs = (F.unix_micros(F.col(b)) - F.unix_micros(F.col(a))) / F.lit(1_000_000.0)
        return F.when(F.col(b) >= F.col(a), secs)

    return firsts.select("session_id", "first_view", "first_cart", "first_purchase",
                         gap("first_view", "first_cart").alias("view_to_cart_seconds"),
                         gap("first_cart", "first_purchase").alias("cart_to_purchase_seconds"))


def session_paths(logs: DataFrame, steps: int = 3) -> DataFrame:
    """``rank, path, sessions``: how often sessions begin with each sequence of event types.

    Steps are rows of type exactly ``view``, ``cart`` or ``purchase``, by time and at
    equal times in that order. Every task keeps only the first ``steps`` rows that it
    has of a session, so a long session is never gathered.
    """
    step = F.array_position(F.array(*map(F.lit, FUNNEL_STEPS)), F.col("event_type"))
    rows = (logs.where(F.col("session_id").isNotNull() & F.col("event_type").isin(*FUNNEL_STEPS))
            .select("session_id", "timestamp", step.alias("step"), "event_type"))
    place = F.row_number().over(Window.partitionBy("session_id").orderBy("timestamp", "step"))
    first = rows.withColumn("place", place).where(F.col("place") <= steps)
    path = F.array_sort(F.collect_list(F.struct("place", "event_type")))["event_type"]
    paths = first.groupBy("session_id").agg(path.alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    # one row per possible path by now
    return paths.select(F.row_number().over(Window.orderBy(F.desc("sessions"), "path")).alias("rank"), "path", "sessions")
