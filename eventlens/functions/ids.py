"""Identifiers for new players and rooms.

Without a key, ids are random UUIDs (``uuid()``), as a live service would make
them. With a key column, the id is derived from the key by hashing, so
replaying the same requests gives the same ids. ``length`` keeps a prefix, as
rooms do with 8 characters (32 bits: collisions become likely near 77,000
rooms, so a caller that needs uniqueness should keep the full length).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_uuid(key: Column, namespace: str = "eventlens") -> Column:
    """UUID-shaped text from SHA-256 of a namespaced key."""
    h = F.sha2(F.concat(F.lit(namespace + ":"), key.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("8"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def assign_ids(df: DataFrame, name: str = "id", key: str | None = None, length: int | None = None,
               namespace: str = "eventlens") -> DataFrame:
    """Add an id column: random UUIDs, or hashed from ``key`` for repeatable ids."""
    value = F.expr("uuid()") if key is None else hashed_uuid(F.col(key), namespace)
    if length:
        value = F.substring(value, 1, length)
    return df.withColumn(name, value)
