"""Shop and game reports against SQL in DuckDB or plain-Python restatements."""

import json
import os
import tempfile
from collections import Counter, defaultdict
from datetime import timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from eventlens.functions.game_json import encode_events
from eventlens.operators import game as game_ops
from eventlens.operators.catalog import product_catalog
from eventlens.plans import game, jobs, shop, streams
from eventlens.sources.tables import read_table
from eventlens.sources.topics import publish_events
from tests.brute import _is_int, _pairs, decode
from tests.oracle import assert_same, rows_of

CASES = [
    ("sales_report", shop.sales_report, shop.SALES_REPORT_SQL),
    ("session_paths", shop.session_paths, shop.SESSION_PATHS_SQL),
    ("user_retention", shop.user_retention, shop.USER_RETENTION_SQL),
    ("basket_recommendations", jobs.basket_recommendations_query, shop.BASKET_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql(spark, folder, name, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), tables, sql)


def messages(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f'SELECT "offset", received_at, value FROM \'{tables}/game_messages.parquet\' ORDER BY 1').fetchall()
    return [(offset, at, value, *decode(value)) for offset, at, value in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_report_matches_plain_python(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    hours, seen = {}, set()
    for _, at, value, valid, fields in messages(tables):
        row = hours.setdefault(at.replace(minute=0, second=0, microsecond=0), [0, 0, 0, 0, None])
        row[0] += 1
        if not valid:
            row[1] += 1
            continue
        if value in seen:
            row[2] += 1
            row[3] += fields["score_delta"]
        seen.add(value)
        if fields["event_time"] is not None:
            delay = (at - fields["event_time"]).total_seconds()
            row[4] = delay if row[4] is None else max(row[4], delay)
    found = game.topic_delivery_report(spark, tables)
    assert found.columns[0] == "hour" and rows_of(map(tuple, found.collect())) == rows_of(
        (hour.replace(tzinfo=None), *row) for hour, row in hours.items())


def test_first_record_of_a_payload_counts_in_its_hour(spark):
    # made up: one payload sent three times over two hours, the later arrival having the smaller offset
    rows = [(5, "2025-03-01 10:10:00", '{"score_delta":7}'), (2, "2025-03-01 11:00:00", '{"score_delta":7}'),
            (9, "2025-03-01 10:59:00", '{"score_delta":7}'), (1, "2025-03-01 10:00:00", None)]
    frame = spark.createDataFrame(rows, "offset bigint, at string, value string").withColumn("received_at", F.to_timestamp("at"))
    from eventlens.functions.game_json import decode_events
    found = game_ops.delivery_report(decode_events(frame)).orderBy("hour").collect()
    assert [tuple(r)[1:] for r in found] == [(3, 1, 2, 14, None), (1, 0, 0, 0, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_play_sessions_match_plain_python(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    events = defaultdict(list)
    for *_, valid, fields in messages(tables):
        if valid and fields["player_id"] is not None and fields["event_time"] is not None:
            events[fields["player_id"]].append((fields["event_time"], fields["score_delta"]))
    expected = []
    for player, played in events.items():
        session = None
        for time, score in sorted(played):
            if session is None or time - session[2] >= timedelta(minutes=30):
                session = [player, time, time, 0, 0]
                expected.append(session)
            session[2], session[3], session[4] = time, session[3] + 1, session[4] + score
    assert rows_of(map(tuple, game.play_sessions(spark, tables).collect())) == rows_of(
        (p, a.replace(tzinfo=None), b.replace(tzinfo=None), n, s) for p, a, b, n, s in expected)


def test_a_break_of_the_whole_gap_starts_a_session(spark):
    rows = [("p", "2025-03-01 10:00:00"), ("p", "2025-03-01 10:29:59.999999"), ("p", "2025-03-01 10:59:59.999999")]
    events = spark.createDataFrame(rows, "player_id string, at string").select(
        "player_id", F.to_timestamp("at").alias("event_time"), F.lit(1).alias("score_delta"), F.lit(True).alias("valid"))
    assert sorted(r.messages for r in game_ops.play_sessions(events).collect()) == [1, 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_player_scores_follow_the_topic(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    totals = Counter()
    for *_, valid, fields in messages(tables):
        if valid and fields["player_id"] is not None:
            totals[fields["player_id"]] += fields["score_delta"]
    stored = duckdb.sql(f"SELECT player_id, username, total_score FROM '{tables}/players.parquet'").fetchall()
    out = tempfile.mkdtemp(prefix="sync-")
    players = read_table(spark, tables, "players")
    synced = jobs.sync_player_scores(players, game.player_totals(spark, tables), out)
    assert rows_of(map(tuple, synced.collect())) == rows_of((p, n, totals.get(p, s or 0)) for p, n, s in stored)
    unknown = {r.player_id for r in spark.read.parquet(f"{out}/unknown_players").collect()} - {None}
    assert unknown == set(totals) - {p for p, *_ in stored}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_matches_plain_python(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    import re
    latest = {}
    rows = duckdb.sql("SELECT product_id, epoch_us(timestamp), product_metadata FROM "
                      f"'{tables}/shop_events.parquet' WHERE product_id IS NOT NULL AND product_metadata IS NOT NULL").fetchall()
    for product, time, text in rows:
        try:
            fields = json.loads(text, object_pairs_hook=_pairs)
        except ValueError:
            continue
        if isinstance(fields, dict) and not fields.repeated:
            latest[product] = max(latest.get(product, (0, b"")), (time, text.encode()))
    expected = []
    for product, (time, text) in latest.items():
        fields, found = json.loads(text), re.search(r'"category":[ \t\n\x0b\f\r]*"([^"]+)"', text.decode())
        brand, stock = fields.get("brand"), fields.get("stock")
        expected.append((product, found[1] if found else "Unknown", brand if isinstance(brand, str) else None,
                         stock if _is_int(stock) else None, time))
    got = jobs.product_catalog_query(spark, tables).withColumn("updated_at", F.unix_micros("updated_at"))
    assert rows_of(map(tuple, got.collect())) == rows_of(expected)


def test_catalog_reads_only_usable_metadata(spark):
    # made-up metadata, from the first to the last event of each product
    texts = [("a", '{"brand":"B\\u00e9","stock":3,"category":"x"}'), ("a", '{"stock":4,"stock":5}'), ("a", '[{"stock":6}]'),
             ("a", "{'stock':7}"), ("b", '{"brand":5,"stock":1.0}'), ("c", '{"stock":99999999999999999999,"Brand":"no"}'),
             ("d", None), ("e", '{"a":{"k":1,"k":2},"stock":-2}'), (None, "{}")]
    logs = spark.createDataFrame([(p, k, t) for k, (p, t) in enumerate(texts)], "product_id string, at int, product_metadata string")
    found = product_catalog(logs.withColumn("timestamp", F.timestamp_seconds("at"))).collect()
    assert sorted(map(tuple, (r[:4] for r in found))) == [
        ("a", "x", "Bé", 3), ("b", "Unknown", None, None), ("c", "Unknown", None, None), ("e", "Unknown", None, -2)]


def test_topic_is_consumed_in_portions(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="topic-")
    stored = read_table(spark, odd_dir, "game_messages").where("value is not null").select("value")
    broken = spark.createDataFrame([('{\n"player_id":\n"two lines", "score_delta":5}',), ("[1]",)], "value string")
    for portion in [*stored.randomSplit([0.5, 0.5], 1), broken]:
        publish_events(portion, "parquet", f"{run}/topic")
        totals = streams.consume_game_topic(spark, f"{run}/out", "parquet", f"{run}/topic")
    again = streams.consume_game_topic(spark, f"{run}/out", "parquet", f"{run}/topic")
    expected = rows_of([*map(tuple, game.player_totals(spark, odd_dir).collect()), ("two lines", 5, 1)])
    assert rows_of(map(tuple, totals.collect())) == expected == rows_of(map(tuple, again.collect()))
    from eventlens.streaming.game import read_quarantine
    bad = read_quarantine(spark, f"{run}/out/quarantine").collect()
    assert len(bad) == 1 + game.decoded_messages(spark, odd_dir).where("not valid and value is not null").count()
    assert all(r.error for r in bad) and "[1]" in {r.value for r in bad}


def test_published_events_keep_every_field(spark):
    texts = ['{"score_delta":5,"x":{"k":1,"k":2}}', ' {\n "a" : [1,\n2.50] , "timestamp":"old", "b":null,"c":"}\\n\\u00e9" }\n',
             '{"big":12345678901234567890123,"e":1e400}', "{}", "[1]", "", None, '{"a":1']
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, value string")
    stamp = '"timestamp":"2025-04-01T00:00:00.000000"}'
    found = [r.value for r in encode_events(frame, F.lit("2025-04-01").cast("timestamp")).orderBy("id").collect()]
    assert found == ['{"score_delta":5,"x":{"k":1,"k":2},' + stamp, '{"a" : [1, 2.50],"c":"}\\n\\u00e9",' + stamp,
                     '{"big":12345678901234567890123,"e":1e400,' + stamp, "{" + stamp, None, None, None, None]
