"""Game streams: player totals, raw archive, hourly stats, live leaderboard, room admission.

The topic is read from its first offset; each record counts once because the
checkpoint records what each micro-batch covered, and every sink is either
Spark's file sink (exactly-once through its commit log) or a batch-id keyed
write that a replay overwrites. No watermark is set where the results must
count records however late they arrive; such state grows with the number of
keys (players, hours, (hour, player) pairs), not with the number of records.
Two-stream room admission is the exception: it keeps join requests and
creations unless given a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.game_json import decode_events
from eventlens.functions.dates import utc_date
from eventlens.operators.game import player_totals
from eventlens.operators.ranking import leaderboard_order
from eventlens.operators.rooms import ROOM_TTL_SECONDS, expires, life_bucket
from eventlens.sources import keyed_tables
from eventlens.streaming.feed import leaderboard_updates
from eventlens.streaming.runner import start


def totals_stream(messages: DataFrame, table: str, checkpoint: str, **trigger):
    """Upsert ``player_id, total_score, answers`` per player after each micro-batch."""
    totals = player_totals(decode_events(messages))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: keyed_tables.upsert_version(df, table, ["player_id"], bid))
    return start(writer, checkpoint, **trigger)


def quarantine_stream(messages: DataFrame, path: str, checkpoint: str, **trigger):
    """Append invalid records with their position (when the source has one), raw value and reason."""
    position = [c for c in ("offset", "partition") if c in messages.columns]
    bad = decode_events(messages).where(~F.col("valid")).select(*position, "value", "error")
    return start(bad.writeStream.format("parquet").option("path", path).outputMode("append"),
                 checkpoint, **trigger)


def totals_and_quarantine_stream(messages: DataFrame, table: str, quarantine: str, checkpoint: str,
                                 **trigger):
    """One pass per micro-batch: add player totals and quarantine invalid records.

    Each batch is decoded once and kept in memory while it is written twice:
    its invalid records to ``quarantine/batches/batch_id=N`` and its valid
    records' sums and counts added to the keyed totals table. Both writes are
    keyed by the batch id, so a replayed batch replaces its own output.
    """
    position = [c for c in ("offset", "partition") if c in messages.columns]

    def handle(batch: DataFrame, bid: int) -> None:
        decoded = decode_events(batch).persist()
        try:
            keyed_tables.write_batch(decoded.where(~F.col("valid")).select(*position, "value", "error"),
                                     quarantine, bid)
            increments = player_totals(decoded)
            keyed_tables.add_version(increments, table, ["player_id"], ["total_score", "answers"], bid)
        finally:
            decoded.unpersist()

    return start(messages.writeStream.foreachBatch(handle), checkpoint, **trigger)


def read_quarantine(spark, quarantine: str) -> DataFrame | None:
    """All quarantined records written by :func:`totals_and_quarantine_stream`."""
    return keyed_tables.read_batches(spark, quarantine)


def archive_stream(messages: DataFrame, path: str, checkpoint: str, **trigger):
    """Land raw records unchanged, partitioned by the UTC date they were received.

    The file sink commits each micro-batch's files in its own log, so readers
    see every record exactly once even after a restart mid-batch.
    """
    rows = messages.select("offset", "partition", "received_at", "value",
                           utc_date(F.col("received_at")).alias("received_date"))
    writer = (rows.writeStream.format("parquet").option("path", path)
              .partitionBy("received_date").outputMode("append"))
    return start(writer, checkpoint, **trigger)


def feed_stream(messages: DataFrame, path: str, checkpoint: str, **trigger):
    """Forward leaderboard update payloads to an append-only table."""
    writer = (leaderboard_updates(messages).writeStream.format("parquet").option("path", path)
              .outputMode("append"))
    return start(writer, checkpoint, **trigger)


def hourly_counts_stream(messages: DataFrame, table: str, checkpoint: str, **trigger):
    """Additive hourly measures, upserted for the windows each batch changes."""
    needed = ["valid", "type", "correct", "score_delta", "event_time"]
    ev = decode_events(messages, columns=needed).where(F.col("valid") & F.col("event_time").isNotNull())
    counts = ev.groupBy(F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("type") == "answer").cast("bigint").alias("answers"),
        F.count_if(F.col("correct")).cast("bigint").alias("correct_answers"),
        F.sum("score_delta").cast("bigint").alias("score_total"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: keyed_tables.upsert_version(df, table, ["window_start"], bid))
    return start(writer, checkpoint, **trigger)


def hourly_players_stream(messages: DataFrame, table: str, checkpoint: str, **trigger):
    """Distinct players per hour: each (hour, player) passes the dedup state once.

    A streaming distinct count is kept exact by deduplicating (hour, player)
    in state and adding each batch's first sightings to the hour's count.
    """
    ev = decode_events(messages, columns=["valid", "player_id", "event_time"]).where(
        F.col("valid") & F.col("event_time").isNotNull() & F.col("player_id").isNotNull())
    firsts = ev.select(F.window("event_time", "1 hour").start.alias("window_start"), "player_id") \
        .dropDuplicates(["window_start", "player_id"])
    writer = firsts.writeStream.outputMode("append").foreachBatch(
        lambda df, bid: keyed_tables.add_version(
            df.groupBy("window_start").agg(F.count(F.lit(1)).alias("players")),
            table, ["window_start"], ["players"], bid))
    return start(writer, checkpoint, **trigger)


def read_hourly_stats(spark, counts_table: str, players_table: str) -> DataFrame:
    """Join the two hourly tables into ``window_start, window_end, ...`` rows."""
    counts = keyed_tables.read_current(spark, counts_table)
    players = keyed_tables.read_current(spark, players_table)
    if players is None:
        players = spark.createDataFrame([], "window_start timestamp, players bigint")
    out = counts.join(players, "window_start", "left")
    return out.select("window_start",
                      (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "messages", "answers", "correct_answers", "score_total",
                      F.coalesce(F.col("players"), F.lit(0)).cast("bigint").alias("players"))


def leaderboard_stream(writes: DataFrame, scores_table: str, top_table: str, checkpoint: str,
                       top: int = 10, **trigger):
    """Keep each player's latest score in state and publish the top ``top`` per batch.

    Streaming aggregation holds the latest (seq, score) per player; each batch
    upserts the changed players into the current-score table and ranks that
    table. Every task keeps only its own best ``top`` players for the ranking.
    """
    latest = writes.groupBy("player_id").agg(F.max_by("score", "seq").alias("score"),
                                             F.max("seq").alias("last_seq"))
    order = leaderboard_order()

    def publish(df, bid):
        keyed_tables.upsert_version(df, scores_table, ["player_id"], bid)
        scores = keyed_tables.read_current(df.sparkSession, scores_table)
        rank = F.row_number().over(Window.orderBy(*order))
        ranked = scores.orderBy(*order).limit(top).select("player_id", rank.cast("bigint").alias("rank"), "score")
        keyed_tables.write_batch(ranked, top_table, bid)

    writer = latest.writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, **trigger)


def room_admission_stream(joins: DataFrame, creates: DataFrame, path: str, checkpoint: str,
                          ttl_seconds: int = ROOM_TTL_SECONDS, watermark: str | None = None, **trigger):
    """Admit joins while creations and joins arrive on two streams.

    A stream-stream inner join on room id, time bucket and the room's lifetime keeps pending
    joins and known rooms in state, so a join that arrives before its room's
    creation is admitted when the creation arrives. The bucket, one lifetime wide, spreads the requests of a room
    whose id is used over and over. Every join request is also
    recorded as seen; the accepted flag of a request is true once any match
    has been emitted for it.

    Without ``watermark`` every row counts however late, and the join state
    keeps all rows. With a delay such as ``"6 hours"``, rows later than that
    are dropped and Spark evicts creations whose lifetime has passed the
    joins' watermark, bounding the state.
    """
    c = creates.select(F.col("room_id").alias("c_room_id"), "created_at")
    if watermark:
        joins = joins.withWatermark("joined_at", watermark)
        c = c.withWatermark("created_at", watermark)
    own = life_bucket(F.col("created_at"), ttl_seconds)
    c = c.withColumn("c_bucket", F.explode(F.array(own, own + 1)))
    asks = joins.withColumn("bucket", life_bucket(F.col("joined_at"), ttl_seconds))
    live = ((F.col("room_id") == F.col("c_room_id")) & (F.col("bucket") == F.col("c_bucket"))
            & (F.col("created_at") <= F.col("joined_at"))
            & (F.col("joined_at") < expires(F.col("created_at"), ttl_seconds)))
    matched = asks.join(c, live, "inner").select("seq", "room_id", "player_id", "joined_at",
                                                  F.lit(True).alias("accepted"))
    seen = joins.select("seq", "room_id", "player_id", "joined_at", F.lit(False).alias("accepted"))
    writer = (seen.unionByName(matched).writeStream.format("parquet").option("path", path)
              .outputMode("append"))
    return start(writer, checkpoint, **trigger)


def read_room_admission(spark, path: str) -> DataFrame:
    """One row per join request with its current ``accepted`` flag."""
    rows = spark.read.parquet(path)
    return rows.groupBy("seq", "room_id", "player_id", "joined_at").agg(F.max("accepted").alias("accepted"))
