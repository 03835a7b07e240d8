"""Players: lookup by id, registration of sign-ups, recent-player cache, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.ids import hashed_uuid

RECENT_TTL_SECONDS = 3600
PLAYER_NOT_FOUND = "Player not found"


def lookup_players(players: DataFrame, ids: DataFrame, strict: bool = False) -> DataFrame:
    """``player_id, found, username, total_score`` per requested id.

    A missing stored score reads as 0. In strict mode any unknown id fails the
    call with ``Player not found``, whatever is done with its result.
    """
    if strict and not ids.join(players, "player_id", "left_anti").isEmpty():
        raise LookupError(PLAYER_NOT_FOUND)
    stored = players.select("player_id", "username", "total_score", F.lit(True).alias("_hit"))
    joined = ids.select("player_id").distinct().join(stored, "player_id", "left")
    found = F.col("_hit").isNotNull()
    return joined.select(
        "player_id", found.alias("found"), "username",
        F.when(found, F.coalesce(F.col("total_score"), F.lit(0))).cast("bigint").alias("total_score"))


def new_player_id(key) -> F.Column:
    """A UUID-shaped id derived from a request key, so a rerun gives the same id.

    The version nibble is 8, which random (version 4) ids never carry.
    """
    return hashed_uuid(key, "eventlens-player")


def register_players(signups: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """One new player per sign-up: ``request_id, player_id, username, total_score`` = 0.

    Usernames are kept as requested and not checked for uniqueness. When the
    player store is given, the new ids are checked against it and a clash fails
    the job rather than overwrite a player.
    """
    out = signups.select("request_id", new_player_id(F.col("request_id")).alias("player_id"),
                         "username", F.lit(0).cast("bigint").alias("total_score"))
    if players is not None:
        clash = players.select(F.col("player_id").alias("_taken"), F.lit(True).alias("_clash"))
        out = (out.join(clash, out.player_id == clash._taken, "left")
               .withColumn("total_score", F.when(F.col("_clash").isNull(), F.col("total_score"))
                           .otherwise(F.raise_error(F.lit("generated player id already taken")).cast("bigint")))
               .drop("_taken", "_clash"))
    return out


def recent_players(signups: DataFrame, as_of, ttl_seconds: int = RECENT_TTL_SECONDS) -> DataFrame:
    """Sign-ups still cached at ``as_of``: requested_at <= as_of < requested_at + ttl."""
    at = F.lit(as_of).cast("timestamp")
    ttl = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))
    return (signups.where((F.col("requested_at") <= at) & (F.col("requested_at") > at - ttl))
            .select("request_id", "username", "requested_at", (F.col("requested_at") + ttl).alias("expires_at")))


def duplicate_usernames(players: DataFrame) -> DataFrame:
    """Usernames (compared exactly) held by two or more players."""
    return (players.groupBy("username").agg(F.count(F.lit(1)).alias("players"))
            .where(F.col("players") >= 2))
