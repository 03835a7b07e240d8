"""Stream jobs equal their batch counterparts after several micro-batches and a restart."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.operators import affinity, basket
from eventlens.plans import game, shop
from eventlens.sources import keyed_tables
from eventlens.streaming import game as game_streams
from eventlens.streaming import shop as shop_streams
from eventlens.streaming.runner import run_to_end
from tests.oracle import rows_of


class SplitSource:
    """A table cut into shuffled part files that arrive in two deliveries."""

    def __init__(self, spark, table_path, parts=6, seed=7):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="stream-src-")
        staged = os.path.join(self.root, "staged")
        df = spark.read.parquet(table_path)
        self.schema = df.schema
        df.repartition(parts, F.rand(seed)).write.parquet(staged)
        self.files = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
        self.live = os.path.join(self.root, "live")
        os.makedirs(self.live)

    def deliver(self, files):
        for f in files:
            shutil.copy(f, self.live)

    def stream(self):
        return self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1).parquet(self.live)


def _two_runs(src, start_query):
    half = len(src.files) // 2
    src.deliver(src.files[:half])
    run_to_end(start_query(src.stream()))
    src.deliver(src.files[half:])
    run_to_end(start_query(src.stream()))


def _same(df_a, df_b):
    a = [tuple(r) for r in df_a.collect()]
    b = [tuple(r) for r in df_b.select(*df_a.columns).collect()]
    assert rows_of(a) == rows_of(b)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-work-")


def test_category_counts_stream_equals_batch(spark, sf001, work):
    src = SplitSource(spark, f"{sf001}/shop_events.parquet")
    _two_runs(src, lambda s: shop_streams.category_counts_stream(s, f"{work}/t", f"{work}/ck"))
    versions = (keyed_tables.committed_batches(spark, f"{work}/t", "snapshot")
                + keyed_tables.committed_batches(spark, f"{work}/t", "delta"))
    assert len(versions) >= 4
    _same(keyed_tables.read_current(spark, f"{work}/t"), shop.category_distribution(spark, sf001))


def test_user_affinity_stream_equals_batch(spark, sf001, work):
    src = SplitSource(spark, f"{sf001}/shop_events.parquet")
    _two_runs(src, lambda s: shop_streams.user_affinity_stream(s, f"{work}/t", f"{work}/ck"))
    _same(keyed_tables.read_current(spark, f"{work}/t"), shop.user_affinity(spark, sf001))


def test_market_basket_stream_equals_batch(spark, sf001, work):
    src = SplitSource(spark, f"{sf001}/shop_events.parquet")
    _two_runs(src, lambda s: shop_streams.market_basket_stream(s, f"{work}/t", f"{work}/ck"))
    _same(keyed_tables.read_current(spark, f"{work}/t"), shop.market_basket(spark, sf001))


def test_market_basket_stream_on_odd_rows(spark, odd_dir, work):
    src = SplitSource(spark, f"{odd_dir}/shop_events.parquet", parts=5, seed=3)
    _two_runs(src, lambda s: shop_streams.market_basket_stream(s, f"{work}/t", f"{work}/ck"))
    _same(keyed_tables.read_current(spark, f"{work}/t"), shop.market_basket(spark, odd_dir))


def test_totals_stream_equals_batch(spark, sf001, work):
    src = SplitSource(spark, f"{sf001}/game_messages.parquet")
    _two_runs(src, lambda s: game_streams.totals_stream(s, f"{work}/t", f"{work}/ck"))
    _same(keyed_tables.read_current(spark, f"{work}/t"), game.player_totals(spark, sf001))


def test_quarantine_holds_every_invalid_record_once(spark, sf001, work):
    src = SplitSource(spark, f"{sf001}/game_messages.parquet")
    _two_runs(src, lambda s: game_streams.quarantine_stream(s, f"{work}/q", f"{work}/ck"))
    bad = game.decode_game_events(spark, sf001).where(~F.col("valid")).select("offset", "error")
    _same(spark.read.parquet(f"{work}/q").select("offset", "error"), bad)


def test_archive_exactly_once(spark, sf001, work):
    src = SplitSource(spark, f"{sf001}/game_messages.parquet")
    _two_runs(src, lambda s: game_streams.archive_stream(s, f"{work}/a", f"{work}/ck"))
    got = spark.read.parquet(f"{work}/a")
    raw = spark.read.parquet(f"{sf001}/game_messages.parquet")
    want = raw.withColumn("received_date", F.to_date(F.col("received_at")))
    _same(got.select(*want.columns), want)


def test_hourly_stats_stream_equals_batch(spark, sf001, work):
    src = SplitSource(spark, f"{sf001}/game_messages.parquet")
    _two_runs(src, lambda s: game_streams.hourly_counts_stream(s, f"{work}/c", f"{work}/ck1"))
    _two_runs(src, lambda s: game_streams.hourly_players_stream(s, f"{work}/p", f"{work}/ck2"))
    got = game_streams.read_hourly_stats(spark, f"{work}/c", f"{work}/p")
    _same(got, game.hourly_answer_stats_batch(spark, sf001))


def test_leaderboard_stream_equals_top_ten(spark, sf001, work):
    src = SplitSource(spark, f"{sf001}/score_writes.parquet")
    _two_runs(src, lambda s: game_streams.leaderboard_stream(s, f"{work}/s", f"{work}/top", f"{work}/ck"))
    _same(keyed_tables.latest_batch(spark, f"{work}/top"), game.leaderboard(spark, sf001))


def test_room_admission_stream_equals_batch(spark, sf001, work):
    joins = SplitSource(spark, f"{sf001}/room_joins.parquet", parts=4, seed=1)
    creates = SplitSource(spark, f"{sf001}/room_creates.parquet", parts=3, seed=2)
    # joins arrive first, creations later, so some joins wait for their room
    joins.deliver(joins.files)
    creates.deliver(creates.files[:1])
    run_to_end(game_streams.room_admission_stream(joins.stream(), creates.stream(), f"{work}/a", f"{work}/ck"))
    creates.deliver(creates.files[1:])
    run_to_end(game_streams.room_admission_stream(joins.stream(), creates.stream(), f"{work}/a", f"{work}/ck"))
    got = game_streams.read_room_admission(spark, f"{work}/a")
    _same(got, game.admit_room_joins(spark, sf001))


def test_feed_stream_forwards_updates(spark, sf001, work):
    src = SplitSource(spark, f"{sf001}/channel_messages.parquet", parts=3)
    _two_runs(src, lambda s: game_streams.feed_stream(s, f"{work}/f", f"{work}/ck"))
    _same(spark.read.parquet(f"{work}/f"), game.leaderboard_update_feed_batch(spark, sf001))


def test_room_admission_with_watermark_keeps_in_order_results(spark, sf001, work):
    joins = SplitSource(spark, f"{sf001}/room_joins.parquet", parts=1, seed=1)
    creates = SplitSource(spark, f"{sf001}/room_creates.parquet", parts=1, seed=2)
    joins.deliver(joins.files)
    creates.deliver(creates.files)
    run_to_end(game_streams.room_admission_stream(joins.stream(), creates.stream(), f"{work}/a", f"{work}/ck",
                                                  watermark="30 days"))
    got = game_streams.read_room_admission(spark, f"{work}/a")
    _same(got, game.admit_room_joins(spark, sf001))


class _State:
    """Stand-in for Spark's per-key state handle, for calling the state function directly."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


@pytest.mark.parametrize("small_cells", [0, 10_000])
def test_session_increments_add_up_to_pair_counts(monkeypatch, small_cells):
    import random

    import pandas as pd

    monkeypatch.setattr(shop_streams, "SMALL_SESSION_CELLS", small_cells)
    monkeypatch.setattr(shop_streams, "PAIR_SLICE_CELLS", 7)
    rng = random.Random(5)
    items = [rng.choice("ABCDEFGH") for _ in range(60)]
    state, totals = _State(), {}
    for lo in range(0, 60, 13):
        batch = pd.DataFrame({"session_id": "s", "product_id": items[lo:lo + 13]})
        for frame in shop_streams._session_pair_increments(("s",), iter([batch]), state):
            for a, b, f in frame.itertuples(index=False):
                totals[(a, b)] = totals.get((a, b), 0) + f
    want = {}
    for i, a in enumerate(items):
        for b in items:
            if a < b:
                want[(a, b)] = want.get((a, b), 0) + 1
    assert totals == want


@pytest.mark.parametrize("small_cells", [0, 10_000])
def test_sessions_of_one_bucket_are_counted_apart(monkeypatch, small_cells):
    import pandas as pd

    monkeypatch.setattr(shop_streams, "SMALL_SESSION_CELLS", small_cells)
    state, totals = _State(), {}
    for rows in ([("s", "A"), ("t", "B"), ("t", "C")], [("s", "B"), ("t", "B"), ("u", "A")]):
        batch = pd.DataFrame(rows, columns=["session_id", "product_id"])
        for frame in shop_streams._session_pair_increments((1,), iter([batch]), state):
            for a, b, f in frame.itertuples(index=False):
                totals[(a, b)] = totals.get((a, b), 0) + f
    assert totals == {("A", "B"): 1, ("B", "C"): 2}


def test_leaderboard_survives_drops(spark, work):
    # made-up writes: the leaders drop below all others, a few or many at a time
    src_dir = tempfile.mkdtemp(prefix="lb-src-")
    batches = [
        [(i, f"p{i:02d}", float(100 - i)) for i in range(30)],
        [(100, "p00", -1.0)],
        [(101 + i, f"p{i + 1:02d}", -1.0) for i in range(3)],
        [(110 + i, f"p{i + 4:02d}", -1.0) for i in range(12)],
        [(200, "p29", 500.0), (201, "zz", 99.0)],
    ]
    schema = "seq bigint, player_id string, score double"
    from eventlens.operators import ranking
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src_dir)
        stream = spark.readStream.schema(schema).parquet(src_dir)
        run_to_end(game_streams.leaderboard_stream(stream, f"{work}/s", f"{work}/top", f"{work}/ck"))
        everything = spark.createDataFrame([r for b in batches[:n + 1] for r in b], schema)
        want = ranking.leaderboard(ranking.current_scores(everything), top=10)
        _same(keyed_tables.latest_batch(spark, f"{work}/top"), want)


def _forget_last_commit(checkpoint):
    """Make the checkpoint look like the process died after the sink wrote its last batch."""
    commits = sorted((int(n), n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    os.remove(os.path.join(checkpoint, "commits", commits[-1][1]))
    crc = os.path.join(checkpoint, "commits", f".{commits[-1][1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("job", ["counts", "basket", "totals", "archive"])
def test_replayed_batch_counts_once(spark, sf001, work, job):
    table = "game_messages" if job in ("totals", "archive") else "shop_events"
    src = SplitSource(spark, f"{sf001}/{table}.parquet", parts=4, seed=11)
    start = {
        "counts": lambda s: shop_streams.category_counts_stream(s, f"{work}/t", f"{work}/ck"),
        "basket": lambda s: shop_streams.market_basket_stream(s, f"{work}/t", f"{work}/ck"),
        "totals": lambda s: game_streams.totals_stream(s, f"{work}/t", f"{work}/ck"),
        "archive": lambda s: game_streams.archive_stream(s, f"{work}/t", f"{work}/ck"),
    }[job]
    src.deliver(src.files)
    run_to_end(start(src.stream()))
    _forget_last_commit(f"{work}/ck")
    run_to_end(start(src.stream()))
    if job == "archive":
        got = spark.read.parquet(f"{work}/t").select("offset")
        assert got.count() == got.distinct().count() == spark.read.parquet(f"{sf001}/game_messages.parquet").count()
        return
    want = {"counts": shop.category_distribution, "basket": shop.market_basket, "totals": game.player_totals}[job]
    _same(keyed_tables.read_current(spark, f"{work}/t"), want(spark, sf001))


def test_one_pass_totals_and_quarantine(spark, sf001, work):
    src = SplitSource(spark, f"{sf001}/game_messages.parquet", parts=5, seed=4)
    _two_runs(src, lambda s: game_streams.totals_and_quarantine_stream(s, f"{work}/t", f"{work}/q", f"{work}/ck"))
    _forget_last_commit(f"{work}/ck")
    run_to_end(game_streams.totals_and_quarantine_stream(src.stream(), f"{work}/t", f"{work}/q", f"{work}/ck"))
    _same(keyed_tables.read_current(spark, f"{work}/t"), game.player_totals(spark, sf001))
    bad = game.decode_game_events(spark, sf001).where(~F.col("valid")).select("offset", "error")
    _same(game_streams.read_quarantine(spark, f"{work}/q").select("offset", "error"), bad)
