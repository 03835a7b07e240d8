"""Event weights for category affinity: purchase 5, cart 3, anything else 1.

Only the exact lower-case names count; ``Purchase``, `` cart``, empty and null
event types all fall back to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight of each event type in category affinity; every other type weighs 1.
EVENT_WEIGHTS = {"purchase": 5, "cart": 3}
DEFAULT_WEIGHT = 1


def event_weight(event_type: Column, weights: dict | None = None) -> Column:
    expr = None
    for name, weight in (weights or EVENT_WEIGHTS).items():
        cond = event_type == F.lit(name)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    if expr is None:
        return F.lit(DEFAULT_WEIGHT)
    return expr.otherwise(F.lit(DEFAULT_WEIGHT)).cast("int")


def weight_events(logs: DataFrame, weights: dict | None = None, name: str = "weight") -> DataFrame:
    """Add an integer weight per row from its event type."""
    return logs.withColumn(name, event_weight(F.col("event_type"), weights))
