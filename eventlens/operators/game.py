"""Game-event aggregates over decoded events.

Totals are per player and for all time: ``answers`` counts every valid message
whatever its type, a missing player forms one null key, deltas may be negative,
and a payload sent twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import utc_date


def player_totals(events: DataFrame) -> DataFrame:
    """``player_id, total_score, answers`` over valid decoded events."""
    return (events.where(F.col("valid")).groupBy("player_id")
            .agg(F.sum("score_delta").cast("bigint").alias("total_score"),
                 F.count(F.lit(1)).alias("answers")))


def question_stats(events: DataFrame) -> DataFrame:
    """Per question: answers, correct answers, mean response time, distinct players."""
    answers = events.where(F.col("valid") & (F.col("type") == "answer") & F.col("question_id").isNotNull())
    return answers.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("correct")).cast("bigint").alias("correct_answers"),
        F.avg("response_time_ms").alias("mean_response_ms"),
        F.count_distinct("player_id").alias("players"),
    )


def hourly_answer_stats(events: DataFrame) -> DataFrame:
    """Per event-time hour: messages, answers, correct answers, score total, players."""
    timed = events.where(F.col("valid") & F.col("event_time").isNotNull())
    return (timed.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("type") == "answer").cast("bigint").alias("answers"),
        F.count_if(F.col("correct")).cast("bigint").alias("correct_answers"),
        F.sum("score_delta").cast("bigint").alias("score_total"),
        F.count_distinct("player_id").alias("players"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "messages", "answers", "correct_answers", "score_total", "players"))


def approx_daily_active_players(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per UTC day of the event time (HyperLogLog++)."""
    active = events.where(F.col("valid") & F.col("event_time").isNotNull() & F.col("player_id").isNotNull())
    return (active.groupBy(utc_date(F.col("event_time")).alias("day"))
            .agg(F.approx_count_distinct("player_id", rsd).cast("double").alias("players_estimate")))


def approx_response_time_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 response time per question (rank error about n / accuracy)."""
    answers = events.where(F.col("valid") & (F.col("type") == "answer") & F.col("question_id").isNotNull()
                           & F.col("response_time_ms").isNotNull())
    q = F.percentile_approx("response_time_ms", [0.5, 0.9, 0.99], accuracy)
    return (answers.groupBy("question_id").agg(F.count(F.lit(1)).alias("answers"), q.alias("q"))
            .select("question_id", "answers", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


HOUR_MICROS = 3_600_000_000


def answer_streaks(events: DataFrame, slice_micros: int = HOUR_MICROS) -> DataFrame:
    """Per player: longest run of consecutive correct answers in event-time order.

    Answers are valid records of type exactly ``answer`` with a player and an
    event time, ordered by event time then offset; ``correct`` true continues a
    run, anything else ends it. Runs are found inside (player, hour) slices
    with windows, so a very active player is spread over many tasks; each
    slice is then summarised (leading run, trailing run, longest inner run,
    whether every answer was correct) and the slices of a player are folded in
    time order. The folded list is one entry per active hour, bounded by the
    time span rather than by the number of answers.
    """
    answers = events.where(F.col("valid") & (F.col("type") == "answer") & F.col("player_id").isNotNull()
                           & F.col("event_time").isNotNull())
    ok = F.coalesce(F.col("correct"), F.lit(False))
    rows = answers.select("player_id", "event_time", "offset", ok.alias("ok"),
                          F.floor(F.unix_micros("event_time") / F.lit(slice_micros)).alias("slice"))
    upto = Window.partitionBy("player_id", "slice").orderBy("event_time", "offset") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("run", F.sum((~F.col("ok")).cast("int")).over(upto))
    runs = rows.groupBy("player_id", "slice", "run").agg(
        F.count_if(F.col("ok")).alias("length"), F.count(F.lit(1)).alias("rows"))
    slices = runs.groupBy("player_id", "slice").agg(
        F.max(F.when(F.col("run") == 0, F.col("length"))).alias("lead"),
        F.max_by("length", "run").alias("trail"),
        F.max("length").alias("inner"),
        (F.max("run") == 0).alias("all_ok"),
        F.sum("rows").alias("answers"),
        F.sum("length").alias("correct"))
    slices = slices.withColumn("lead", F.coalesce(F.col("lead"), F.lit(0)))
    per_player = slices.groupBy("player_id").agg(
        F.array_sort(F.collect_list(F.struct("slice", "lead", "trail", "inner", "all_ok"))).alias("parts"),
        F.sum("answers").alias("answers"), F.sum("correct").alias("correct_answers"))
    zero = F.struct(F.lit(0).cast("bigint").alias("best"), F.lit(0).cast("bigint").alias("current"))

    def step(acc, s):
        carried = acc["current"] + s["lead"]
        best = F.greatest(acc["best"], carried, s["inner"])
        return F.when(s["all_ok"], F.struct(best.alias("best"), carried.alias("current"))) \
            .otherwise(F.struct(best.alias("best"), s["trail"].cast("bigint").alias("current")))

    folded = F.aggregate("parts", zero, step)
    return per_player.select("player_id", F.greatest(folded["best"], folded["current"]).alias("longest_streak"),
                             F.col("answers").cast("bigint"), F.col("correct_answers").cast("bigint"))


def score_mismatches(scores: DataFrame, totals: DataFrame) -> DataFrame:
    """Players whose latest leaderboard score differs from their total over the game topic.

    ``scores`` has ``player_id, score`` (latest leaderboard write), ``totals``
    has ``player_id, total_score``. A player present on one side only counts as
    a mismatch, with null on the other side; the null player key of the topic
    totals is left out, as it names no player.
    """
    left = scores.select("player_id", F.col("score").alias("leaderboard_score"))
    right = totals.where(F.col("player_id").isNotNull()).select(
        "player_id", F.col("total_score").alias("topic_total"))
    both = left.join(right, "player_id", "full_outer")
    differs = ~F.col("leaderboard_score").eqNullSafe(F.col("topic_total").cast("double"))
    return both.where(differs).select(
        "player_id", "leaderboard_score", "topic_total",
        (F.col("leaderboard_score") - F.col("topic_total")).alias("difference"))


def question_difficulty(events: DataFrame) -> DataFrame:
    """Per question: share of correct answers and the mean correct rate of its players.

    A player's correct rate is over all of their valid answers (type exactly
    ``answer``, ``correct`` true counts, anything else does not). A question
    answered correctly less often than its players usually manage is hard; one
    whose players are weak overall is not. Players' rates are one row per
    player, joined back to the distinct (question, player) pairs.
    """
    answers = events.where(F.col("valid") & (F.col("type") == "answer") & F.col("question_id").isNotNull())
    ok = F.coalesce(F.col("correct"), F.lit(False)).cast("int")
    per_question = answers.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("answers"), F.avg(ok).alias("correct_share"))
    known = answers.where(F.col("player_id").isNotNull())
    rates = known.groupBy("player_id").agg(F.avg(ok).alias("player_rate"))
    pairs = known.select("question_id", "player_id").distinct()
    skill = pairs.join(rates, "player_id").groupBy("question_id").agg(
        F.avg("player_rate").alias("players_mean_rate"), F.count(F.lit(1)).alias("players"))
    return per_question.join(skill, "question_id", "left").select(
        "question_id", "answers", "correct_share", "players_mean_rate",
        F.coalesce(F.col("players"), F.lit(0)).cast("bigint").alias("players"))


def delivery_report(events: DataFrame, value_col: str = "value") -> DataFrame:
    """Per hour of arrival: records, invalid ones, ones sent again and their score, and the longest delay.

    A valid record was sent again when one with a smaller offset has the same value;
    values are compared by SHA-256. Records are first summed up per hour and value,
    which leaves one row per hour of even the most repeated value to look for its
    first record.
    """
    micros = F.unix_micros("received_at")
    value = F.when(F.col("valid"), F.unhex(F.sha2(F.col(value_col), 256)))
    per_value = events.groupBy(F.floor(micros / F.lit(HOUR_MICROS)).alias("hour"), value.alias("value")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("score_delta").alias("score"),
        F.min(F.when(F.col("valid"), F.struct("offset", "score_delta"))).alias("first"),
        F.max(F.when(F.col("valid"), micros - F.unix_micros("event_time"))).alias("delay"))
    earliest = F.min("first.offset").over(Window.partitionBy("value"))
    valid, holds_first = F.col("value").isNotNull(), F.col("first.offset") == F.col("earliest")
    rows = per_value.where(valid).withColumn("earliest", earliest).unionByName(
        per_value.where(~valid), allowMissingColumns=True)
    again = F.when(valid, F.col("records") - F.when(holds_first, 1).otherwise(0)).otherwise(0)
    score = F.when(valid, F.col("score") - F.when(holds_first, F.col("first.score_delta")).otherwise(0)).otherwise(0)
    return rows.groupBy("hour").agg(
        F.sum("records").alias("records"), F.sum(F.when(valid, 0).otherwise(F.col("records"))).alias("invalid_records"),
        F.sum(again).alias("resent_records"), F.sum(score).cast("bigint").alias("resent_score"),
        (F.max("delay") / 1e6).alias("max_delay_seconds"),
    ).withColumn("hour", F.timestamp_micros(F.col("hour") * HOUR_MICROS))


def play_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """``player_id, started_at, ended_at, messages, score``: events of a player without a break of ``gap``.

    Valid events with a player and an event time count, whatever their type.
    """
    timed = events.where(F.col("valid") & F.col("player_id").isNotNull() & F.col("event_time").isNotNull())
    # windows that only touch would be merged, so each ends just before the gap is over
    window = F.session_window("event_time", F.lit(f"{gap} -1 microseconds"))
    return (timed.groupBy("player_id", window.alias("session"))
            .agg(F.max("event_time").alias("ended_at"), F.count(F.lit(1)).alias("messages"),
                 F.sum("score_delta").cast("bigint").alias("score"))
            .select("player_id", F.col("session.start").alias("started_at"), "ended_at", "messages", "score"))


def synced_scores(players: DataFrame, totals: DataFrame) -> DataFrame:
    """``player_id, username, total_score`` of all stored players, with their topic total where they have one."""
    return players.join(totals.select("player_id", F.col("total_score").alias("topic_total")), "player_id", "left").select(
        "player_id", "username", F.coalesce("topic_total", "total_score", F.lit(0)).cast("bigint").alias("total_score"))
