"""Learned models: held-out quality, feature timing, and output shape rules."""

import os
from datetime import datetime, timedelta, timezone

import duckdb
from pyspark.sql import functions as F

from eventlens.operators.models import cart_examples, recommend_categories, train_cart_conversion, user_segments
from eventlens.operators.affinity import user_affinity
from eventlens.sources.tables import read_table

LOG_SCHEMA = ("timestamp timestamp, session_id string, user_id bigint, event_type string, product_id string, "
              "price double, referrer string, user_metadata string, product_metadata string")
T0 = datetime(2025, 3, 2, 10, tzinfo=timezone.utc)


def test_cart_model_quality_on_held_out(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "cart-model-test")
    _, scored, auc = train_cart_conversion(read_table(spark, tables, "shop_events"), out)
    expected = duckdb.sql(f"""SELECT count(DISTINCT (session_id, product_id)) FROM '{tables}/shop_events.parquet'
        WHERE event_type = 'cart' AND session_id IS NOT NULL AND product_id IS NOT NULL
          AND lower(right(session_id, 1)) IN ('0', '1')""").fetchall()[0][0]
    rows = scored.collect()
    assert len(rows) == expected >= 1000
    assert len({(r["session_id"], r["product_id"]) for r in rows}) == len(rows)
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert auc >= 0.62
    assert os.path.exists(os.path.join(out, "stages"))
    from eventlens.operators.models import score_carts
    small = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "shop_events")
    rescored = score_carts(small, out).collect()
    assert rescored and all(0.0 <= r["probability"] <= 1.0 for r in rescored)


def test_features_ignore_later_rows(spark):
    # a made-up session for the test
    base = [
        (T0, "s0", 1, "view", "A", 5.0), (T0 + timedelta(seconds=1), "s0", 1, "purchase", "B", 5.0),
        (T0 + timedelta(seconds=2), "s0", 1, "cart", "A", 5.0),
    ]
    later = [(T0 + timedelta(seconds=3), "s0", 1, "purchase", "A", 5.0),
             (T0 + timedelta(hours=2), "s0", 1, "purchase", "C", 5.0),
             (T0 + timedelta(seconds=4), "s0", 1, "cart", "A", 5.0)]

    def feats(rows):
        df = spark.createDataFrame([(t, s, u, e, p, pr, "email", '{"tier": "gold"}', None)
                                    for t, s, u, e, p, pr in rows], LOG_SCHEMA)
        r = cart_examples(df).where("product_id = 'A'").first().asDict()
        r.pop("label")
        return r

    before, after = feats(base), feats(base + later)
    assert before == after
    assert before["log_session_purchases"] > 0 and before["log_views_before"] > 0


def test_features_ignore_sessions_that_ended_later(spark):
    # made-up sessions for the test: s2 starts on the day before s1 does and ends after it began
    day = timedelta(days=1)
    base = [(T0 - 5 * day, "s9", 1, "cart", "A", 5.0), (T0, "s1", 1, "view", "A", 5.0), (T0 + day, "s1", 1, "cart", "A", 5.0)]
    overlapping = [(T0 - day, "s2", 1, "purchase", "A", 5.0), (T0 + day, "s2", 1, "purchase", "A", 5.0)]
    earlier = [(T0 - 2 * day, "s3", 1, "purchase", "A", 5.0)]

    def feats(rows):
        df = spark.createDataFrame([(*r, "email", None, None) for r in rows], LOG_SCHEMA)
        return cart_examples(df).where("session_id = 's1'").first().asDict()

    assert feats(base) == feats(base + overlapping) != feats(base + earlier)


def test_recommendations_are_new_categories(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    logs = read_table(spark, tables, "shop_events")
    recs = recommend_categories(logs, k=5)
    engaged = user_affinity(logs).where("user_id IS NOT NULL").select("user_id", "category")
    assert recs.join(engaged, ["user_id", "category"]).count() == 0
    per_user = {p["user_id"]: (p["n"], p["r"]) for p in
                recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("r")).collect()}
    n_categories = engaged.select("category").distinct().count()
    for row in engaged.groupBy("user_id").count().collect():
        expected = min(5, n_categories - row["count"])
        if expected > 0:
            assert per_user[row["user_id"]] == (expected, expected)


def test_every_user_gets_one_segment(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    logs = read_table(spark, tables, "shop_events")
    segs = user_segments(logs, k=6)
    users = user_affinity(logs).select("user_id").distinct().count()
    rows = segs.collect()
    assert len(rows) == users
    assert len({r["user_id"] for r in rows}) == users
    assert {r["segment"] for r in rows} <= set(range(6))
