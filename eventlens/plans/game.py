"""Quiz-game jobs over the stored topic, player, leaderboard and room tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. Where a job's result can be stated in plain SQL, the statement
sits beside it as ``*_SQL``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.game_json import decode_events, encode_events, valid_events
from eventlens.operators import game, players, ranking, rooms
from eventlens.sources.tables import read_table, read_table_for_parsing

# Moment at which live rooms and the recent-player cache are reported.
REPORT_AS_OF = datetime(2025, 3, 15, 12, 0, 0, tzinfo=timezone.utc)
# Emit time stamped on republished game events.
PUBLISH_EMIT_TIME = datetime(2025, 4, 1, 12, 34, 56, 789012, tzinfo=timezone.utc)


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored topic record with its decoded event columns (all input columns kept)."""
    return decode_events(read_table_for_parsing(spark, tables_dir, "game_messages"))


def decode_game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record parsed to typed event columns, with invalid ones flagged."""
    return decoded_messages(spark, tables_dir).select(
        "offset", "valid", "type", "player_id", "question_id", "correct", "response_time_ms",
        "score_delta", "event_time", "error")


def player_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time score total and message count per player over the stored topic."""
    return game.player_totals(decoded_messages(spark, tables_dir))


def question_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: answers, correct answers, mean response time and distinct players."""
    return game.question_stats(decoded_messages(spark, tables_dir))


def hourly_answer_stats_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly activity by event time over the stored topic (the stream's final state)."""
    return game.hourly_answer_stats(decoded_messages(spark, tables_dir))


def question_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: correct share against the usual correct rate of the players who answered it."""
    return game.question_difficulty(decoded_messages(spark, tables_dir))


def player_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive correct answers per player, in event-time order."""
    return game.answer_streaks(decoded_messages(spark, tables_dir))


def topic_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival: records that were broken, sent again or late, and the score of the repeats."""
    return game.delivery_report(decoded_messages(spark, tables_dir))


def play_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's events split into play sessions at breaks of 30 minutes."""
    return game.play_sessions(decoded_messages(spark, tables_dir))


def stale_leaderboard_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose leaderboard score disagrees with their all-time topic total."""
    return game.score_mismatches(current_scores(spark, tables_dir), player_totals(spark, tables_dir))


def approx_daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per UTC day, within about 1% relative error."""
    return game.approx_daily_active_players(decoded_messages(spark, tables_dir))


def approx_response_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile answer time per question."""
    return game.approx_response_time_quantiles(decoded_messages(spark, tables_dir))


def game_event_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events re-serialised with the fixed emit time, keyed by source offset."""
    valid = valid_events(decoded_messages(spark, tables_dir)).select(
        F.col("offset").alias("source_offset"), "value")
    return encode_events(valid, emitted_at=F.lit(PUBLISH_EMIT_TIME))


def current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's latest written leaderboard score."""
    return ranking.current_scores(read_table(spark, tables_dir, "score_writes"))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top ten of the global leaderboard, ranked from 1."""
    return ranking.leaderboard(current_scores(spark, tables_dir), top=10)


def full_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player ranked on the global leaderboard."""
    return ranking.full_leaderboard(current_scores(spark, tables_dir))


def player_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard position (from 0) of every player who asked to join a room."""
    requests = read_table(spark, tables_dir, "room_joins")
    return ranking.player_positions(current_scores(spark, tables_dir), requests)


def player_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored players fetched for every id on the leaderboard, unknown ids flagged."""
    ids = read_table(spark, tables_dir, "score_writes")
    return players.lookup_players(read_table(spark, tables_dir, "players"), ids, strict=False)


def player_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One new player per sign-up request, with a repeatable fresh id and score 0."""
    return players.register_players(read_table(spark, tables_dir, "signups"),
                                    read_table(spark, tables_dir, "players"))


def recent_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups still in the one-hour recent-player cache at the report time."""
    return players.recent_players(read_table(spark, tables_dir, "signups"), REPORT_AS_OF)


def duplicate_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames held by more than one stored player."""
    return players.duplicate_usernames(read_table(spark, tables_dir, "players"))


def create_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms made from creation requests, each waiting with its host and a two-hour life."""
    return rooms.create_rooms(read_table(spark, tables_dir, "room_creates"))


def admit_room_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each join request with whether its room existed at that moment."""
    admitted = rooms.admit_room_joins(read_table(spark, tables_dir, "room_joins"),
                                      read_table(spark, tables_dir, "room_creates"))
    return admitted.select("seq", "room_id", "player_id", "joined_at", "accepted")


def room_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct players admitted to each room."""
    admitted = rooms.admit_room_joins(read_table(spark, tables_dir, "room_joins"),
                                      read_table(spark, tables_dir, "room_creates"))
    return rooms.room_members(admitted)


def room_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player count of every room creation: the host plus accepted joins."""
    creates = read_table(spark, tables_dir, "room_creates")
    admitted = rooms.admit_room_joins(read_table(spark, tables_dir, "room_joins"), creates)
    return rooms.room_occupancy(creates, admitted)


def room_fill_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted joins per minute of each room's two-hour life."""
    admitted = rooms.admit_room_joins(read_table(spark, tables_dir, "room_joins"),
                                      read_table(spark, tables_dir, "room_creates"))
    return rooms.room_fill_timeline(admitted)


def live_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms still alive at the report time."""
    return rooms.live_rooms(read_table(spark, tables_dir, "room_creates"), REPORT_AS_OF)


def room_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room ids created more than once."""
    return rooms.room_id_collisions(read_table(spark, tables_dir, "room_creates"))


def leaderboard_update_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard update payloads of the pub/sub log, control messages dropped."""
    from eventlens.streaming.feed import leaderboard_updates
    return leaderboard_updates(read_table(spark, tables_dir, "channel_messages"))


CURRENT_SCORES_SQL = """
SELECT player_id, arg_max(score, seq) AS score, max(seq) AS last_seq FROM score_writes GROUP BY player_id"""

FULL_LEADERBOARD_SQL = f"""
SELECT player_id, CAST(row_number() OVER (ORDER BY score DESC, player_id DESC) AS BIGINT) AS rank, score
FROM ({CURRENT_SCORES_SQL})"""

LEADERBOARD_SQL = f"SELECT * FROM ({FULL_LEADERBOARD_SQL}) WHERE rank <= 10"

PLAYER_RANKS_SQL = f"""
SELECT r.player_id, CAST(l.rank - 1 AS BIGINT) AS position
FROM (SELECT DISTINCT player_id FROM room_joins) r LEFT JOIN ({FULL_LEADERBOARD_SQL}) l USING (player_id)"""

PLAYER_LOOKUP_SQL = """
SELECT r.player_id, p.player_id IS NOT NULL AS found, p.username,
       CASE WHEN p.player_id IS NOT NULL THEN coalesce(p.total_score, 0) END AS total_score
FROM (SELECT DISTINCT player_id FROM score_writes) r LEFT JOIN players p USING (player_id)"""

RECENT_PLAYERS_SQL = """
SELECT request_id, username, requested_at, requested_at + INTERVAL 3600 SECOND AS expires_at
FROM signups
WHERE requested_at <= TIMESTAMPTZ '2025-03-15 12:00:00+00'
  AND TIMESTAMPTZ '2025-03-15 12:00:00+00' < requested_at + INTERVAL 3600 SECOND"""

DUPLICATE_USERNAMES_SQL = """
SELECT username, count(*) AS players FROM players GROUP BY username HAVING count(*) >= 2"""

CREATE_ROOMS_SQL = """
SELECT room_id, host_player_id, 'waiting' AS status, CAST(1 AS BIGINT) AS player_count, created_at,
       created_at + INTERVAL 7200 SECOND AS expires_at
FROM room_creates"""

ADMIT_ROOM_JOINS_SQL = """
SELECT j.seq, j.room_id, j.player_id, j.joined_at,
       EXISTS (SELECT 1 FROM room_creates c WHERE c.room_id = j.room_id AND c.created_at <= j.joined_at
               AND j.joined_at < c.created_at + INTERVAL 7200 SECOND) AS accepted
FROM room_joins j"""

ROOM_MEMBERS_SQL = f"SELECT DISTINCT room_id, player_id FROM ({ADMIT_ROOM_JOINS_SQL}) WHERE accepted"

ROOM_LIFECYCLE_SQL = """
WITH c AS (SELECT DISTINCT room_id, created_at FROM room_creates),
m AS (SELECT j.seq, j.room_id, max(c.created_at) AS created_at
      FROM room_joins j JOIN c ON c.room_id = j.room_id AND c.created_at <= j.joined_at
       AND j.joined_at < c.created_at + INTERVAL 7200 SECOND
      GROUP BY j.seq, j.room_id)
SELECT c.room_id, c.created_at, 'waiting' AS status,
       CAST(1 + (SELECT count(*) FROM m WHERE m.room_id = c.room_id AND m.created_at = c.created_at) AS BIGINT)
         AS player_count
FROM c"""

LIVE_ROOMS_SQL = """
WITH latest AS (SELECT room_id, max(created_at) AS created_at FROM room_creates
                WHERE created_at <= TIMESTAMPTZ '2025-03-15 12:00:00+00' GROUP BY room_id)
SELECT l.room_id, max(c.host_player_id) AS host_player_id, l.created_at,
       l.created_at + INTERVAL 7200 SECOND AS expires_at
FROM latest l JOIN room_creates c ON c.room_id = l.room_id AND c.created_at = l.created_at
WHERE TIMESTAMPTZ '2025-03-15 12:00:00+00' < l.created_at + INTERVAL 7200 SECOND
GROUP BY l.room_id, l.created_at"""

ROOM_ID_COLLISIONS_SQL = """
SELECT room_id, count(DISTINCT created_at) AS creations, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at, count(DISTINCT host_player_id) AS hosts
FROM room_creates GROUP BY room_id HAVING count(DISTINCT created_at) >= 2"""

LEADERBOARD_UPDATE_FEED_SQL = """
SELECT seq, data FROM channel_messages WHERE channel = 'leaderboard:updates' AND type = 'message'"""

ROOM_FILL_TIMELINE_SQL = """
WITH c AS (SELECT DISTINCT room_id, created_at FROM room_creates),
m AS (SELECT j.seq, j.room_id, j.joined_at, max(c.created_at) AS created_at
      FROM room_joins j JOIN c ON c.room_id = j.room_id AND c.created_at <= j.joined_at
       AND j.joined_at < c.created_at + INTERVAL 7200 SECOND
      GROUP BY j.seq, j.room_id, j.joined_at)
SELECT room_id, created_at,
       CAST(floor((epoch_us(joined_at) - epoch_us(created_at)) / 60000000) AS INTEGER) AS minute,
       count(*) AS joins
FROM m GROUP BY 1, 2, 3"""
