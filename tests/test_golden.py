"""Small hand-built cases with worked-out answers, including odd rows."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventlens.functions.category import category_of
from eventlens.functions.game_json import decode_events
from eventlens.operators import affinity, basket, carts, game, players, ranking, rooms
from eventlens.operators.audit import with_metadata_issue

LOG_SCHEMA = ("timestamp timestamp, session_id string, user_id bigint, event_type string, product_id string, "
              "price double, referrer string, user_metadata string, product_metadata string")

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def shop_log(spark):
    # a made-up shop log for the test: sessions, users, products and metadata are invented
    rows = [
        ("s1", 1, "view", "A", '{"category": "Books"}'),
        ("s1", 1, "cart", "A", '{"category": "Books"}'),
        ("s1", 1, "purchase", "A", '{"category": "Books"}'),
        ("s1", 1, "purchase", "A", '{"category": "Books"}'),
        ("s1", 1, "purchase", "B", '{"category":"Toys"}'),
        ("s2", 2, "purchase", "A", '{"category": "Books"}'),
        ("s2", 2, "purchase", "B", '{"category": "Toys"}'),
        ("s2", 2, "purchase", "C", '{"brand": "X"}'),
        ("s3", 1, "cart", "A", '{"category": "Books"}'),
        ("s3", 1, "cart", "B", '{"category": "Toys"}'),
        (None, 2, "purchase", "A", None),
        (None, 2, "purchase", "B", '{"category": ""}'),
        ("s4", 2, "refund", "B", '{"category": "Toys"}'),
    ]
    data = [(T0 + timedelta(minutes=i), s, u, e, p, 1.0, "direct", "{}", m) for i, (s, u, e, p, m) in enumerate(rows)]
    return spark.createDataFrame(data, LOG_SCHEMA)


def test_category_distribution(shop_log):
    got = {r["category"]: r["count"] for r in affinity.category_distribution(shop_log).collect()}
    assert got == {"Books": 6, "Toys": 4, "Unknown": 2, None: 1}


def test_market_basket_counts_row_pairs(shop_log):
    got = {(r["item1"], r["item2"]): r["frequency"] for r in basket.market_basket(shop_log).collect()}
    assert got == {("A", "B"): 3, ("A", "C"): 1, ("B", "C"): 1}
    rows = basket.session_item_pairs(shop_log).collect()
    assert sorted((r["session_id"], r["item1"], r["item2"]) for r in rows) == [
        ("s1", "A", "B"), ("s1", "A", "B"), ("s2", "A", "B"), ("s2", "A", "C"), ("s2", "B", "C")]


def test_hot_sessions_are_split_without_changing_counts(shop_log):
    counts = basket.basket_counts(shop_log)
    normal = {tuple(r) for r in basket.pair_frequencies(counts).collect()}
    split = {tuple(r) for r in basket.session_pair_weights(counts, hot_products=1)
             .groupBy("item1", "item2").agg(F.sum("weight")).collect()}
    assert normal == split


def test_ordered_affinity(shop_log):
    got = [(r["user_id"], r["category"], r["affinity_score"])
           for r in affinity.ordered_affinity(affinity.user_affinity(shop_log), n=None).collect()]
    assert got == [(1, "Books", 17), (1, "Toys", 8), (2, "Toys", 6), (2, "Books", 5)]


def test_profiles_strongest_first(shop_log):
    prof = {r["user_id"]: [(c["category"], c["affinity_score"]) for c in r["categories"]]
            for r in affinity.user_profiles(affinity.user_affinity(shop_log)).collect()}
    assert prof == {1: [("Books", 17), ("Toys", 8)], 2: [("Toys", 6), ("Books", 5)]}


def test_abandoned_carts_and_labels(shop_log):
    labelled = carts.label_discounts(carts.abandoned_carts(shop_log), affinity.user_affinity(shop_log))
    got = sorted(tuple(r) for r in labelled.collect())
    assert got == [("s3", 1, "A", "Books", "High_Discount"), ("s3", 1, "B", "Toys", "Standard_Reminder")]


def test_bought_with_both_directions(shop_log):
    got = [tuple(r) for r in basket.bought_with(basket.market_basket(shop_log), k=1)
           .orderBy("product_id").collect()]
    assert got == [("A", 1, "B", 3), ("B", 1, "A", 3), ("C", 1, "A", 1)]


@pytest.mark.parametrize("text,expected", [
    ('{"x": {"category": "Inner"}, "category": "Outer"}', "Inner"),
    ('broken "category": "Toys"', "Toys"),
    ('{"category" : "Toys"}', "Unknown"),
    ('{"Category": "Toys"}', "Unknown"),
    ('{"subcategory": "Toys"}', "Unknown"),
    ('{"category": 7}', "Unknown"),
    ('{"category": null}', "Unknown"),
    ('{"category": "Books "}', "Books "),
    ('{"category":\n  "Łódź"}', "Łódź"),
    (None, None),
])
def test_category_pattern(spark, text, expected):
    df = spark.createDataFrame([(text,)], "m string")
    assert df.select(category_of(F.col("m"))).first()[0] == expected


# made-up game payloads for the test, several deliberately broken
PAYLOADS = [
    ('{"type":"answer","player_id":"player_1","question_id":"q_42","correct":true,"response_time_ms":1200,'
     '"score_delta":100}', True),
    ('{"player_id":"player_1","score_delta":-25}', True),
    ('{"type":"join","player_id":"player_2"}', True),
    ('{"score_delta":5}', True),
    ('{"player_id":"player_1","score_delta":null}', False),
    ('{"player_id":"player_1","score_delta":"5"}', False),
    ('{"player_id":"player_1","score_delta":5.0}', False),
    ('{"player_id":"player_1","score_delta":1e2}', False),
    ('{"player_id":"player_1","score_delta":5,"score_delta":6}', False),
    ('{"player_id":7,"score_delta":5}', False),
    ('[1]', False),
    ('{"score_delta":5} x', False),
    ('{"score_delta":5} {"score_delta":6}', False),
    ('{bad', False),
    ('', False),
    (None, False),
]


def test_decode_gives_only_the_columns_asked_for(spark):
    # invented payloads: braces inside and after the object, and event times that do not exist
    stamped = '{"timestamp": "%s"}'
    payloads = {
        '{"player_id": "a"}': (None, None), '{"player_id": "}"}': (None, None), ' {"x": {"y": []}} ': (None, None), "{}": (None, None),
        '{"x": 1}}': ("not one JSON value", None), '{"x": 1},{"y": 2}': ("not one JSON value", None), '{"x": 1},{"y": 2}]': ("not one JSON value", None),
        '{"x": }': ("not one JSON value", None), "{": ("not one JSON value", None), "": ("not one JSON value", None), '["}"]': ("not a JSON object", None),
        '{"x": 1, "x": 2}': ("repeated top-level key", None), None: ("null payload", None),
        stamped % "2024-02-29T23:59:59.5": (None, 1709251199500000), stamped % "2023-02-29T00:00:00": (None, None),
        stamped % "2024-01-01T24:00:00": (None, None), stamped % "0000-01-01T00:00:00": (None, -62167219200000000), stamped % "2024-01-01T00:00:00\\n": (None, None),
        stamped % "2024-01-01 00:00:00": (None, None), stamped % "2024-01-01T00:00:00.1234567": (None, None),
    }
    found = decode_events(spark.createDataFrame([(p,) for p in payloads], "value string"), columns=["error", "event_time"])
    assert found.columns == ["value", "error", "event_time"]
    got = {r["value"]: (r["error"], r["at"]) for r in found.select("value", "error", F.unix_micros("event_time").alias("at")).collect()}
    assert got == payloads


def test_decode_flags_bad_payloads(spark):
    # a key repeated inside a nested value is allowed; only top-level repeats are invalid
    cases = PAYLOADS + [('  {"score_delta":5}  ', True), ('{"player_id":"p","extra":{"k":1,"k":2}}', True),
                        ('{"extra":{"k":1},"extra":{"k":2}}', False)]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "offset bigint, value string")
    got = {r["offset"]: r for r in decode_events(df).collect()}
    for i, (_, ok) in enumerate(cases):
        assert got[i]["valid"] == ok, cases[i]
        assert (got[i]["error"] is None) == ok


def test_totals_from_sample_payloads(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PAYLOADS)], "offset bigint, value string")
    got = {r["player_id"]: (r["total_score"], r["answers"]) for r in game.player_totals(decode_events(df)).collect()}
    assert got == {"player_1": (75, 2), "player_2": (0, 1), None: (5, 1)}


@pytest.fixture(scope="module")
def writes(spark):
    data = [(1, "a", 50.0), (2, "b", 70.0), (3, "c", 70.0), (4, "a", 90.0), (5, "a", 10.0), (6, "d", 20.0)]
    return ranking.current_scores(spark.createDataFrame(data, "seq bigint, player_id string, score double"))


@pytest.mark.parametrize("top,expected", [
    (10, ["c", "b", "d", "a"]), (0, ["c", "b", "d", "a"]), (2, ["c", "b"]), (-1, ["c", "b", "d"]), (-4, []),
])
def test_leaderboard_limits(writes, top, expected):
    rows = ranking.leaderboard(writes, top=top).orderBy("rank").collect()
    assert [r["player_id"] for r in rows] == expected
    assert [r["rank"] for r in rows] == list(range(1, len(expected) + 1))


def test_positions_from_zero(spark, writes):
    asks = spark.createDataFrame([("c",), ("a",), ("zz",)], "player_id string")
    got = {r["player_id"]: r["position"] for r in ranking.player_positions(writes, asks).collect()}
    assert got == {"c": 0, "a": 3, "zz": None}


def test_global_rank_many_partitions(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("player_id"),
                                     (F.col("id") % 7).cast("double").alias("score"))
    ranked = ranking.global_rank(df, ranking.leaderboard_order(), partitions=13)
    got = [r["player_id"] for r in ranked.orderBy("rank").collect()]
    want = [r["player_id"] for r in df.orderBy(*ranking.leaderboard_order()).collect()]
    assert got == want
    assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 5001))


def test_rooms_admission_and_counts(spark):
    # made-up room ids, hosts and players for the test
    creates = spark.createDataFrame([("r1", "h", T0)], "room_id string, host_player_id string, created_at timestamp")
    asks = [(1, "r1", "p5", -5), (2, "r1", "p1", 10), (3, "r1", "p1", 20), (4, "r1", "p2", 7199),
            (5, "r1", "p3", 7200), (6, "r9", "p4", 30)]
    joins = spark.createDataFrame([(s, r, p, T0 + timedelta(seconds=t)) for s, r, p, t in asks],
                                  "seq bigint, room_id string, player_id string, joined_at timestamp")
    admitted = rooms.admit_room_joins(joins, creates)
    accepted = {r["seq"]: r["accepted"] for r in admitted.collect()}
    assert accepted == {1: False, 2: True, 3: True, 4: True, 5: False, 6: False}
    occ = [tuple(r) for r in rooms.room_occupancy(creates, admitted).collect()]
    assert occ == [("r1", T0.replace(tzinfo=None), "waiting", 4)] or occ[0][2:] == ("waiting", 4)
    members = sorted(r["player_id"] for r in rooms.room_members(admitted).collect())
    assert members == ["p1", "p2"]
    assert rooms.live_rooms(creates, T0 + timedelta(seconds=7199)).count() == 1
    assert rooms.live_rooms(creates, T0 + timedelta(seconds=7200)).count() == 0


def test_registration_and_lookup(spark):
    # made-up usernames and stored players for the test
    signups = spark.createDataFrame([(1, "kari", T0), (2, "kari", T0)],
                                    "request_id bigint, username string, requested_at timestamp")
    made = players.register_players(signups).collect()
    assert len({r["player_id"] for r in made}) == 2 and all(r["total_score"] == 0 for r in made)
    again = players.register_players(signups).collect()
    assert [r["player_id"] for r in made] == [r["player_id"] for r in again]
    stored = spark.createDataFrame([("p1", "x", None), ("p2", "y", 7)],
                                   "player_id string, username string, total_score bigint")
    asks = spark.createDataFrame([("p1",), ("p2",), ("nope",)], "player_id string")
    got = {r["player_id"]: (r["found"], r["total_score"]) for r in players.lookup_players(stored, asks).collect()}
    assert got == {"p1": (True, 0), "p2": (True, 7), "nope": (False, None)}
    with pytest.raises(Exception, match="Player not found"):
        players.lookup_players(stored, asks, strict=True).count()


def test_json_rules_do_not_depend_on_the_session(spark):
    # made-up payloads for the test
    payloads = {
        '{"type": "a"}': True, '{"type": "a"}]': False, '{"type": "a"} ] junk': False, '{"type": "a"} {}': False,
        '{"extra": {"k": 1, "k": 2}}': True, '{"type": "a", "type": "b"}': False, "{'type': 'a'}": False,
        '{"extra": NaN}': False, '[{"type": "a"}]': False, '{"score_delta": null}': False, '{"type": null}': True,
        '{"score_delta": 1.0}': False, "": False,
    }
    metadata = {
        '{"category": "A"}': None, '{"category": "A"}]': "invalid_json", '{"category": "A", "category": "A"}': "invalid_json",
        '{"category": {"k": 1, "k": 2}}': "non_string_category", '{"x": {"k": 1, "k": 2}, "category": "A"}': None,
        "{'category': {\"k\": 1, \"k\": 2}}": "invalid_json", '{"category": null}': "non_string_category",
        "{}": "no_category",
    }
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.variant.allowDuplicateKeys", setting)
            decoded = decode_events(spark.createDataFrame([(p,) for p in payloads], "value string")).collect()
            assert {r["value"]: r["valid"] for r in decoded} == payloads
            audited = with_metadata_issue(spark.createDataFrame([(m,) for m in metadata], "product_metadata string"))
            assert {r["product_metadata"]: r["issue"] for r in audited.collect()} == metadata
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)


def test_encode_restamps_and_drops_nulls(spark):
    # a made-up payload for the test
    df = spark.createDataFrame([('{"type":"answer","n":null,"timestamp":"old","x":{"y":[1,2]}}',)], "value string")
    stamp = F.lit(datetime(2025, 4, 1, 12, 34, 56, 789012, tzinfo=timezone.utc))
    from eventlens.functions.game_json import encode_events
    out = json.loads(encode_events(df, emitted_at=stamp).first()["value"])
    assert out == {"type": "answer", "x": {"y": [1, 2]}, "timestamp": "2025-04-01T12:34:56.789012"}


def test_assign_ids(spark):
    from eventlens.functions.ids import assign_ids
    df = spark.createDataFrame([(1,), (2,)], "k bigint")
    rnd = assign_ids(df, "id").collect()
    assert len({r["id"] for r in rnd}) == 2 and all(len(r["id"]) == 36 for r in rnd)
    keyed = [r["id"] for r in assign_ids(df, "id", key="k", length=8).orderBy("k").collect()]
    assert keyed == [r["id"] for r in assign_ids(df, "id", key="k", length=8).orderBy("k").collect()]
    assert all(len(i) == 8 for i in keyed)
    made = rooms.create_rooms(spark.createDataFrame([("h", T0)], "host_player_id string, created_at timestamp"))
    row = made.first()
    assert len(row["room_id"]) == 8 and row["status"] == "waiting" and row["player_count"] == 1


def test_live_as_of_half_open(spark):
    df = spark.createDataFrame([(T0,)], "created_at timestamp")
    assert rooms.live_as_of(df, "created_at", 3600, T0).count() == 1
    assert rooms.live_as_of(df, "created_at", 3600, T0 + timedelta(seconds=3599)).count() == 1
    assert rooms.live_as_of(df, "created_at", 3600, T0 + timedelta(seconds=3600)).count() == 0
    assert rooms.live_as_of(df, "created_at", 3600, T0 - timedelta(seconds=1)).count() == 0


def test_text_topic_round_trip(spark):
    from eventlens.sources.topics import publish_events, read_event_stream
    from eventlens.streaming.runner import run_to_end
    folder = tempfile.mkdtemp(prefix="topic-")
    payloads = spark.createDataFrame([(v,) for v, _ in PAYLOADS if v is not None], "value string")
    publish_events(payloads, "text", f"{folder}/topic")
    stream = read_event_stream(spark, "text", path=f"{folder}/topic")
    q = stream.writeStream.format("memory").queryName("topic_round_trip").option(
        "checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start()
    run_to_end(q)
    got = sorted(r["value"] for r in spark.sql("SELECT value FROM topic_round_trip").collect())
    assert got == sorted(v for v, _ in PAYLOADS if v is not None and "\n" not in v)
    from eventlens.streaming.game import quarantine_stream, totals_stream
    from eventlens.sources import keyed_tables
    run_to_end(totals_stream(read_event_stream(spark, "text", path=f"{folder}/topic"),
                             f"{folder}/totals", f"{folder}/ck_totals"))
    run_to_end(quarantine_stream(read_event_stream(spark, "text", path=f"{folder}/topic"),
                                 f"{folder}/bad", f"{folder}/ck_bad"))
    totals = {r["player_id"]: (r["total_score"], r["answers"])
              for r in keyed_tables.read_current(spark, f"{folder}/totals").collect()}
    assert totals == {"player_1": (75, 2), "player_2": (0, 1), None: (5, 1)}
    assert spark.read.parquet(f"{folder}/bad").count() == sum(1 for v, ok in PAYLOADS if v is not None and not ok)


def test_command_line_runs_a_job(spark, tmp_path):
    import os
    from eventlens.__main__ import available_jobs, main
    assert "shop.market_basket" in available_jobs() and "streams.game_totals_stream" in available_jobs()
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "pairs")
    assert main(["run", "shop.top_pairs", "--tables", tables, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["rank", "item1", "item2", "frequency"]


def test_audit_allows_nested_repeats_only(spark):
    # made-up metadata texts for the test
    from eventlens.operators.audit import with_metadata_issue
    texts = ['{"x": {"category": "A", "category": "B"}, "category": "A"}',
             '{"category": "A", "category": "A"}']
    df = spark.createDataFrame([(t, "p") for t in texts], "product_metadata string, product_id string")
    got = [r["issue"] for r in with_metadata_issue(df).collect()]
    assert got == [None, "invalid_json"]
