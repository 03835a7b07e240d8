"""Game rooms: creation, admission of join requests, occupancy and liveness.

A room lives on the half-open interval [created_at, created_at + ttl). A join
is accepted when a creation of its room id holds the join time in that
interval; a later creation of the same id restarts the room, and the join
belongs to the latest creation at or before it. Joins do not extend a room's
life and there is no capacity; a repeat join counts again. The host counts in
the player count but is not a member.

The interval join is an equi-join on (room id, time bucket): with buckets one
lifetime wide, a join can only match creations of its own or the previous
bucket, so each creation is copied to two buckets. A hot room's joins are a
large side that adaptive execution can split, with the creations copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.ids import assign_ids

ROOM_TTL_SECONDS = 7200
WAITING = "waiting"


def life_bucket(ts: Column, ttl_seconds: int) -> Column:
    """Number of the room lifetime that a moment falls in; a join belongs to a creation of its own or the one before."""
    return F.floor(F.unix_micros(ts) / F.lit(ttl_seconds * 1_000_000)).cast("bigint")


def expires(ts: Column, ttl_seconds: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))


def create_rooms(creates: DataFrame, ttl_seconds: int = ROOM_TTL_SECONDS,
                 id_key: str | None = None) -> DataFrame:
    """One waiting room per request, with its host, a count of 1 and an expiry time.

    Requests without a ``room_id`` column get 8-character ids, hashed from
    ``id_key`` when given (repeatable) or random otherwise.
    """
    if "room_id" not in creates.columns:
        creates = assign_ids(creates, "room_id", key=id_key, length=8, namespace="eventlens-room")
    return creates.select(
        "room_id", "host_player_id", F.lit(WAITING).alias("status"),
        F.lit(1).cast("bigint").alias("player_count"), "created_at",
        expires(F.col("created_at"), ttl_seconds).alias("expires_at"))


def admit_room_joins(joins: DataFrame, creates: DataFrame,
                     ttl_seconds: int = ROOM_TTL_SECONDS) -> DataFrame:
    """Each join request with ``accepted`` and ``room_created_at`` (the creation it joined).

    Matches are reduced per request (its own columns, not the time bucket), so
    the reduction needs its own shuffle and adaptive execution stays free to
    split a hot room's side of the join across tasks.
    """
    births = (creates.select("room_id", "created_at").distinct()
              .withColumn("_b", life_bucket(F.col("created_at"), ttl_seconds))
              .withColumn("_b", F.explode(F.array(F.col("_b"), F.col("_b") + 1))))
    asks = joins.withColumn("_b", life_bucket(F.col("joined_at"), ttl_seconds))
    live = ((F.col("created_at") <= F.col("joined_at"))
            & (F.col("joined_at") < expires(F.col("created_at"), ttl_seconds)))
    matched = asks.join(births, ["room_id", "_b"], "left").withColumn(
        "created_at", F.when(live, F.col("created_at")))
    reduced = matched.groupBy(*joins.columns).agg(F.max("created_at").alias("room_created_at"))
    return (reduced.withColumn("accepted", F.col("room_created_at").isNotNull())
            .select(*joins.columns, "accepted", "room_created_at"))


def room_occupancy(creates: DataFrame, admitted: DataFrame) -> DataFrame:
    """``room_id, created_at, status, player_count`` per creation: 1 plus accepted joins."""
    rooms = creates.select("room_id", "created_at").distinct()
    counts = (admitted.where(F.col("accepted"))
              .groupBy("room_id", F.col("room_created_at").alias("created_at"))
              .agg(F.count(F.lit(1)).alias("_joins")))
    return (rooms.join(counts, ["room_id", "created_at"], "left")
            .select("room_id", "created_at", F.lit(WAITING).alias("status"),
                    (F.lit(1) + F.coalesce(F.col("_joins"), F.lit(0))).cast("bigint").alias("player_count")))


def room_members(admitted: DataFrame) -> DataFrame:
    """Distinct accepted (room_id, player_id); membership never expires."""
    return admitted.where(F.col("accepted")).select("room_id", "player_id").distinct()


def live_rooms(creates: DataFrame, as_of, ttl_seconds: int = ROOM_TTL_SECONDS) -> DataFrame:
    """Rooms alive at ``as_of``: the latest creation at or before it, not yet expired.

    Only creations in (as_of - ttl, as_of] can be both latest and alive, so the
    filter goes to the scan; a tie on creation time takes the greatest host.
    """
    at = F.lit(as_of).cast("timestamp")
    recent = creates.where((F.col("created_at") <= at)
                           & (F.col("created_at") > at - F.make_dt_interval(
                               F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))))
    latest = recent.groupBy("room_id").agg(F.max(F.struct("created_at", "host_player_id")).alias("c"))
    return latest.select("room_id", F.col("c.host_player_id").alias("host_player_id"),
                         F.col("c.created_at").alias("created_at"),
                         expires(F.col("c.created_at"), ttl_seconds).alias("expires_at"))


def live_as_of(df: DataFrame, ts_col: str, ttl_seconds: int, as_of) -> DataFrame:
    """Rows still alive at ``as_of``: ``ts <= as_of < ts + ttl`` (half-open lifetime)."""
    at = F.lit(as_of).cast("timestamp")
    ts = F.col(ts_col)
    return df.where((ts <= at) & (at < expires(ts, ttl_seconds)))


def room_id_collisions(creates: DataFrame) -> DataFrame:
    """Room ids created at two or more distinct times."""
    return (creates.groupBy("room_id").agg(
        F.count_distinct("created_at").alias("creations"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.count_distinct("host_player_id").alias("hosts"))
        .where(F.col("creations") >= 2))


def room_fill_timeline(admitted: DataFrame) -> DataFrame:
    """Accepted joins per minute of each room creation's life (minutes 0 to 119).

    Only minutes with at least one accepted join appear; ``joins`` counts the
    requests, repeat joins included.
    """
    accepted = admitted.where(F.col("accepted"))
    minute = F.floor((F.unix_micros("joined_at") - F.unix_micros("room_created_at")) / F.lit(60_000_000))
    return (accepted.groupBy("room_id", F.col("room_created_at").alias("created_at"),
                             minute.cast("int").alias("minute"))
            .agg(F.count(F.lit(1)).alias("joins")))
