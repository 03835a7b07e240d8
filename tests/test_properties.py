"""Properties on generated logs: results match plain Python and ignore row order and splitting."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators import affinity, basket, ranking

LOG_SCHEMA = ("timestamp timestamp, session_id string, user_id bigint, event_type string, product_id string, "
              "price double, referrer string, user_metadata string, product_metadata string")
T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)

# generated, made-up log rows, including dirty event types, null keys and broken metadata
rows = st.lists(st.tuples(
    st.sampled_from(["s1", "s2", "s3", None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from(["purchase", "cart", "view", "Purchase", " cart", "", None]),
    st.sampled_from(["A", "B", "C", "10", "9", None]),
    st.sampled_from(['{"category": "Books"}', '{"category":"Toys "}', '{"category": ""}', '{"brand": 1}',
                     '{"category" : "X"}', None]),
), min_size=0, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, data, parts):
    recs = [(T0 + timedelta(seconds=i), s, u, e, p, 1.0, "direct", "{}", m) for i, (s, u, e, p, m) in enumerate(data)]
    return spark.createDataFrame(recs, LOG_SCHEMA).repartition(parts)


def _pairs_python(data):
    by_session = defaultdict(list)
    for s, _, e, p, _ in data:
        if e == "purchase" and s is not None and p is not None:
            by_session[s].append(p)
    out = Counter()
    for items in by_session.values():
        for a in items:
            for b in items:
                if a < b:
                    out[(a, b)] += 1
    return out


@SETTINGS
@given(data=rows, parts=st.integers(1, 4))
def test_pairs_match_python_and_law(spark, data, parts):
    logs = _frame(spark, data, parts)
    got = {(r["item1"], r["item2"]): r["frequency"] for r in basket.market_basket(logs).collect()}
    assert got == dict(_pairs_python(data))
    assert sum(got.values()) == basket.session_item_pairs(logs).count()


@SETTINGS
@given(data=rows, parts=st.integers(1, 4))
def test_distribution_sums_to_rows_and_ignores_order(spark, data, parts):
    logs = _frame(spark, data, parts)
    dist = {r["category"]: r["count"] for r in affinity.category_distribution(logs).collect()}
    assert sum(dist.values()) == len(data)
    shuffled = _frame(spark, list(reversed(data)), parts + 1)
    assert dist == {r["category"]: r["count"] for r in affinity.category_distribution(shuffled).collect()}


@SETTINGS
@given(data=rows)
def test_profiles_flatten_to_affinity(spark, data):
    logs = _frame(spark, data, 2)
    aff = affinity.user_affinity(logs)
    flat = affinity.user_profiles(aff).select("user_id", F.inline("categories"))
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted(map(tuple, aff.collect()), key=repr)


@SETTINGS
@given(writes=st.lists(st.tuples(st.sampled_from(["a", "b", "c", "B", "d "]),
                                 st.sampled_from([0.0, 25.0, 50.0, -25.0, 12.5])), max_size=30),
       parts=st.integers(1, 5))
def test_ranks_and_positions_agree(spark, writes, parts):
    df = spark.createDataFrame([(i, p, s) for i, (p, s) in enumerate(writes)],
                               "seq bigint, player_id string, score double").repartition(parts)
    scores = ranking.current_scores(df)
    latest = {}
    for p, s in writes:
        latest[p] = s
    order = sorted(latest.items(), key=lambda kv: (-kv[1], [-b for b in kv[0].encode()] + [1]))
    full = {r["player_id"]: r["rank"] for r in ranking.full_leaderboard(scores).collect()}
    assert full == {p: i + 1 for i, (p, _) in enumerate(order)}
    asks = spark.createDataFrame([(p,) for p in list(latest) + ["zz"]], "player_id string")
    pos = {r["player_id"]: r["position"] for r in ranking.player_positions(scores, asks).collect()}
    assert pos == {**{p: full[p] - 1 for p in latest}, "zz": None}
