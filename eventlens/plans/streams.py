"""Stream jobs run over the stored tables as file streams.

Each function reads a stored table as a stream, runs the stream job until
everything present is processed (a catch-up run; a scheduled deployment would
use a processing-time trigger), and returns the job's output table. Output and
checkpoints go to a fresh folder inside the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_run_dir
from eventlens.sources import keyed_tables
from eventlens.sources.tables import stream_table
from eventlens.sources.topics import read_event_stream
from eventlens.streaming import game as game_streams
from eventlens.streaming import shop as shop_streams
from eventlens.streaming.runner import run_to_end


def streaming_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category counts kept current while the shop log streams in."""
    run = new_run_dir(spark, "streaming_category_counts")
    q = shop_streams.category_counts_stream(stream_table(spark, tables_dir, "shop_events"),
                                            f"{run}/counts", f"{run}/checkpoint")
    run_to_end(q)
    return keyed_tables.read_current(spark, f"{run}/counts")


def streaming_user_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User category affinity kept current while the shop log streams in."""
    run = new_run_dir(spark, "streaming_user_affinity")
    q = shop_streams.user_affinity_stream(stream_table(spark, tables_dir, "shop_events"),
                                          f"{run}/affinity", f"{run}/checkpoint")
    run_to_end(q)
    return keyed_tables.read_current(spark, f"{run}/affinity")


def streaming_market_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bought-together pair counts kept current while purchases stream in."""
    run = new_run_dir(spark, "streaming_market_basket")
    q = shop_streams.market_basket_stream(stream_table(spark, tables_dir, "shop_events"),
                                          f"{run}/pairs", f"{run}/checkpoint")
    run_to_end(q)
    return keyed_tables.read_current(spark, f"{run}/pairs")


def game_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player totals upserted while the game topic streams in; bad records quarantined."""
    run = new_run_dir(spark, "game_totals_stream")
    q = game_streams.totals_and_quarantine_stream(stream_table(spark, tables_dir, "game_messages"),
                                                  f"{run}/totals", f"{run}/quarantine", f"{run}/checkpoint")
    run_to_end(q)
    return keyed_tables.read_current(spark, f"{run}/totals")


def consume_game_topic(spark: SparkSession, out_dir: str, fmt: str = "kafka", path: str | None = None,
                       options: dict | None = None) -> DataFrame:
    """Take in what the game topic holds beyond the last run; return every player's all-time totals.

    ``out_dir`` keeps the totals, the ``quarantine`` of invalid messages with their
    reasons, and the progress, so each message counts once over all runs.
    """
    q = game_streams.totals_and_quarantine_stream(read_event_stream(spark, fmt, options, path), f"{out_dir}/totals",
                                                  f"{out_dir}/quarantine", f"{out_dir}/checkpoint")
    run_to_end(q)
    return keyed_tables.read_current(spark, f"{out_dir}/totals")


def game_event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic records landed exactly once in a table partitioned by receive date."""
    run = new_run_dir(spark, "game_event_archive")
    q = game_streams.archive_stream(stream_table(spark, tables_dir, "game_messages"),
                                    f"{run}/archive", f"{run}/checkpoint")
    run_to_end(q)
    return spark.read.parquet(f"{run}/archive").select(
        "offset", "partition", "received_at", "value", "received_date")


def leaderboard_update_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard update payloads forwarded from the pub/sub log, in sequence order."""
    run = new_run_dir(spark, "leaderboard_update_feed")
    q = game_streams.feed_stream(stream_table(spark, tables_dir, "channel_messages"),
                                 f"{run}/feed", f"{run}/checkpoint")
    run_to_end(q)
    return spark.read.parquet(f"{run}/feed").orderBy("seq")


def hourly_answer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly game activity by event time, kept current as the topic streams in."""
    run = new_run_dir(spark, "hourly_answer_stats")
    source = stream_table(spark, tables_dir, "game_messages")
    counts = game_streams.hourly_counts_stream(source, f"{run}/counts", f"{run}/checkpoint_counts")
    players = game_streams.hourly_players_stream(source, f"{run}/players", f"{run}/checkpoint_players")
    run_to_end(counts)
    run_to_end(players)
    return game_streams.read_hourly_stats(spark, f"{run}/counts", f"{run}/players")


def streaming_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard's top ten, refreshed after each micro-batch of score writes."""
    run = new_run_dir(spark, "streaming_leaderboard")
    q = game_streams.leaderboard_stream(stream_table(spark, tables_dir, "score_writes"),
                                        f"{run}/scores", f"{run}/top", f"{run}/checkpoint")
    run_to_end(q)
    return keyed_tables.latest_batch(spark, f"{run}/top")


def streaming_room_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join requests admitted while room creations and joins arrive on two streams."""
    run = new_run_dir(spark, "streaming_room_admission")
    q = game_streams.room_admission_stream(stream_table(spark, tables_dir, "room_joins"),
                                           stream_table(spark, tables_dir, "room_creates"),
                                           f"{run}/admission", f"{run}/checkpoint")
    run_to_end(q)
    return game_streams.read_room_admission(spark, f"{run}/admission")
