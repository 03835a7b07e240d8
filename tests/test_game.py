"""Game jobs: payload decoding against a Python restatement, the rest against SQL."""

from collections import defaultdict

import duckdb
import pytest

from eventlens.plans import game
from tests.brute import decode
from tests.oracle import assert_same

SQL_CASES = [
    ("current_scores", game.current_scores, game.CURRENT_SCORES_SQL),
    ("full_leaderboard", game.full_leaderboard, game.FULL_LEADERBOARD_SQL),
    ("leaderboard", game.leaderboard, game.LEADERBOARD_SQL),
    ("player_ranks", game.player_ranks, game.PLAYER_RANKS_SQL),
    ("player_lookup", game.player_lookup, game.PLAYER_LOOKUP_SQL),
    ("recent_players", game.recent_players, game.RECENT_PLAYERS_SQL),
    ("duplicate_usernames", game.duplicate_usernames, game.DUPLICATE_USERNAMES_SQL),
    ("create_rooms", game.create_rooms, game.CREATE_ROOMS_SQL),
    ("admit_room_joins", game.admit_room_joins, game.ADMIT_ROOM_JOINS_SQL),
    ("room_members", game.room_members, game.ROOM_MEMBERS_SQL),
    ("room_lifecycle", game.room_lifecycle, game.ROOM_LIFECYCLE_SQL),
    ("live_rooms", game.live_rooms, game.LIVE_ROOMS_SQL),
    ("room_id_collisions", game.room_id_collisions, game.ROOM_ID_COLLISIONS_SQL),
    ("room_fill_timeline", game.room_fill_timeline, game.ROOM_FILL_TIMELINE_SQL),
    ("leaderboard_update_feed", game.leaderboard_update_feed_batch, game.LEADERBOARD_UPDATE_FEED_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _messages(tables_dir):
    return duckdb.sql(f"SELECT \"offset\", value FROM '{tables_dir}/game_messages.parquet'").fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_decode_matches_python(spark, tables):
    got = {r["offset"]: r for r in game.decode_game_events(spark, tables).collect()}
    msgs = _messages(tables)
    assert len(got) == len(msgs)
    for offset, value in msgs:
        ok, fields = decode(value)
        row = got[offset]
        assert row["valid"] == ok, (value, row["error"])
        if ok:
            assert row["error"] is None
            for k in ("type", "player_id", "question_id", "correct", "response_time_ms", "score_delta"):
                assert row[k] == fields[k], (k, value)
            assert row["event_time"] == (fields["event_time"].replace(tzinfo=None) if fields["event_time"] else None) \
                or row["event_time"].timestamp() == fields["event_time"].timestamp()
        else:
            assert row["error"] is not None
            assert row["player_id"] is None and row["score_delta"] is None


def test_player_totals_match_python(spark, tables):
    want = defaultdict(lambda: [0, 0])
    for _, value in _messages(tables):
        ok, f = decode(value)
        if ok:
            want[f["player_id"]][0] += f["score_delta"]
            want[f["player_id"]][1] += 1
    got = {r["player_id"]: [r["total_score"], r["answers"]] for r in game.player_totals(spark, tables).collect()}
    assert got == dict(want)


def test_question_stats_match_python(spark, tables):
    acc = defaultdict(lambda: {"n": 0, "c": 0, "rt": [], "p": set()})
    for _, value in _messages(tables):
        ok, f = decode(value)
        if ok and f["type"] == "answer" and f["question_id"] is not None:
            a = acc[f["question_id"]]
            a["n"] += 1
            a["c"] += 1 if f["correct"] is True else 0
            if f["response_time_ms"] is not None:
                a["rt"].append(f["response_time_ms"])
            if f["player_id"] is not None:
                a["p"].add(f["player_id"])
    got = {r["question_id"]: r for r in game.question_stats(spark, tables).collect()}
    assert set(got) == set(acc)
    for q, a in acc.items():
        r = got[q]
        assert (r["answers"], r["correct_answers"], r["players"]) == (a["n"], a["c"], len(a["p"]))
        mean = sum(a["rt"]) / len(a["rt"]) if a["rt"] else None
        assert (r["mean_response_ms"] is None and mean is None) or abs(r["mean_response_ms"] - mean) < 1e-6


def test_publish_keeps_fields_and_restamps(spark, tables):
    import json
    got = {r["source_offset"]: json.loads(r["value"]) for r in game.game_event_publish(spark, tables).collect()}
    expected = {}
    for offset, value in _messages(tables):
        ok, f = decode(value)
        if ok:
            body = {k: v for k, v in f["raw"].items() if k != "timestamp" and v is not None}
            body["timestamp"] = "2025-04-01T12:34:56.789012"
            expected[offset] = body
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == expected[k], (got[k], expected[k])


def test_approx_daily_players_within_five_percent(spark, tables):
    exact = defaultdict(set)
    for _, value in _messages(tables):
        ok, f = decode(value)
        if ok and f["event_time"] is not None and f["player_id"] is not None:
            exact[f["event_time"].date()].add(f["player_id"])
    got = {r["day"]: r["players_estimate"] for r in game.approx_daily_active_players(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


def test_response_quantiles_within_rank_error(spark, tables):
    import math
    times = defaultdict(list)
    for _, value in _messages(tables):
        ok, f = decode(value)
        if ok and f["type"] == "answer" and f["question_id"] is not None and f["response_time_ms"] is not None:
            times[f["question_id"]].append(f["response_time_ms"])
    got = {r["question_id"]: r for r in game.approx_response_time_quantiles(spark, tables).collect()}
    assert set(got) == set(times)
    for q, vals in times.items():
        vals.sort()
        n = len(vals)
        assert got[q]["answers"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target, slack = math.ceil(p * n), math.ceil(0.01 * n)
            lo = vals.index(got[q][col]) + 1
            hi = n - vals[::-1].index(got[q][col])
            assert lo <= target + slack and hi >= target - slack, (q, col)


def test_streaks_match_python(spark, tables):
    per = defaultdict(list)
    for offset, value in _messages(tables):
        ok, f = decode(value)
        if ok and f["type"] == "answer" and f["player_id"] is not None and f["event_time"] is not None:
            per[f["player_id"]].append((f["event_time"], offset, f["correct"] is True))
    want = {}
    for p, items in per.items():
        items.sort()
        best = cur = 0
        for _, _, good in items:
            cur = cur + 1 if good else 0
            best = max(best, cur)
        want[p] = (best, len(items), sum(1 for i in items if i[2]))
    got = {r["player_id"]: (r["longest_streak"], r["answers"], r["correct_answers"])
           for r in game.player_streaks(spark, tables).collect()}
    assert got == want


def test_streaks_across_slices(spark):
    from datetime import datetime, timedelta, timezone
    from eventlens.operators.game import answer_streaks
    t0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
    marks = [1, 1, 0, 1, 1, 1, 1, 0, 1]
    rows = [(i, True, "answer", "p", m == 1, t0 + timedelta(minutes=25 * i)) for i, m in enumerate(marks)]
    df = spark.createDataFrame(rows, "offset bigint, valid boolean, type string, player_id string, "
                                     "correct boolean, event_time timestamp")
    for width in (60_000_000, 3_600_000_000, 86_400_000_000):
        r = answer_streaks(df, slice_micros=width).first()
        assert (r["longest_streak"], r["answers"], r["correct_answers"]) == (4, 9, 7)


def test_hourly_stats_match_python(spark, tables):
    acc = defaultdict(lambda: [0, 0, 0, 0, set()])
    for _, value in _messages(tables):
        ok, f = decode(value)
        if ok and f["event_time"] is not None:
            hour = f["event_time"].replace(minute=0, second=0, microsecond=0)
            a = acc[hour]
            a[0] += 1
            a[1] += f["type"] == "answer"
            a[2] += f["correct"] is True
            a[3] += f["score_delta"]
            if f["player_id"] is not None:
                a[4].add(f["player_id"])
    got = {}
    for r in game.hourly_answer_stats_batch(spark, tables).collect():
        start = r["window_start"].replace(tzinfo=None)
        got[start] = (r["messages"], r["answers"], r["correct_answers"], r["score_total"], r["players"])
        assert (r["window_end"] - r["window_start"]).total_seconds() == 3600
    want = {h.replace(tzinfo=None): (a[0], a[1], a[2], a[3], len(a[4])) for h, a in acc.items()}
    assert got == want


def test_stale_scores_match_python(spark, tables):
    totals = defaultdict(int)
    for _, value in _messages(tables):
        ok, f = decode(value)
        if ok and f["player_id"] is not None:
            totals[f["player_id"]] += f["score_delta"]
    latest = {}
    for seq, pid, score in sorted(duckdb.sql(
            f"SELECT seq, player_id, score FROM '{tables}/score_writes.parquet'").fetchall()):
        latest[pid] = score
    want = {}
    for pid in set(totals) | set(latest):
        a, b = latest.get(pid), totals.get(pid)
        if a is None or b is None or a != float(b):
            want[pid] = (a, b)
    got = {r["player_id"]: (r["leaderboard_score"], r["topic_total"])
           for r in game.stale_leaderboard_scores(spark, tables).collect()}
    assert got == want


def test_answers_sum_to_valid_records(spark, tables):
    from pyspark.sql import functions as F
    valid = game.decode_game_events(spark, tables).where("valid").count()
    assert game.player_totals(spark, tables).agg(F.sum("answers")).first()[0] == valid


def test_question_difficulty_matches_python(spark, tables):
    answers = []
    for _, value in _messages(tables):
        ok, f = decode(value)
        if ok and f["type"] == "answer" and f["question_id"] is not None:
            answers.append((f["question_id"], f["player_id"], 1 if f["correct"] is True else 0))
    by_player = defaultdict(list)
    for q, p, c in answers:
        if p is not None:
            by_player[p].append(c)
    rate = {p: sum(v) / len(v) for p, v in by_player.items()}
    by_q = defaultdict(list)
    players_q = defaultdict(set)
    for q, p, c in answers:
        by_q[q].append(c)
        if p is not None:
            players_q[q].add(p)
    got = {r["question_id"]: r for r in game.question_difficulty(spark, tables).collect()}
    assert set(got) == set(by_q)
    for q, cs in by_q.items():
        r = got[q]
        assert r["answers"] == len(cs) and abs(r["correct_share"] - sum(cs) / len(cs)) < 1e-9
        ps = players_q[q]
        assert r["players"] == len(ps)
        if ps:
            assert abs(r["players_mean_rate"] - sum(rate[p] for p in ps) / len(ps)) < 1e-9
