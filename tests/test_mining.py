"""Mining jobs against exact counts, a union-find and a level-wise itemset count."""

import math
import os
from collections import defaultdict
from itertools import combinations

import duckdb
import pytest

from eventlens.plans import shop
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_reach_within_five_percent(spark, tables):
    _, exact = duck(tables, f"""SELECT category, count(DISTINCT user_id) FROM ({shop.EVENT_CATEGORIES_SQL})
                               WHERE user_id IS NOT NULL GROUP BY category""")
    got = {r["category"]: r["users_estimate"] for r in shop.approx_category_reach(spark, tables).collect()}
    assert set(got) == {c for c, _ in exact}
    for c, n in exact:
        assert abs(got[c] - n) <= 0.05 * n


def test_top_pairs_within_bounds(spark, tables):
    _, exact = duck(tables, shop.MARKET_BASKET_SQL)
    freq = {(a, b): f for a, b, f in exact}
    ranked = sorted(freq.values(), reverse=True)
    f20 = ranked[min(19, len(ranked) - 1)]
    got = shop.approx_top_pairs(spark, tables).collect()
    assert len(got) == min(20, len(freq))
    returned = {(r["item1"], r["item2"]) for r in got}
    for pair, f in freq.items():
        if f > 1.01 * f20:
            assert pair in returned
    for r in got:
        true = freq[(r["item1"], r["item2"])]
        assert true >= 0.99 * f20
        assert abs(r["frequency_estimate"] - true) <= 0.01 * true


def test_components_match_union_find(spark, tables):
    _, exact = duck(tables, shop.MARKET_BASKET_SQL)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, f in exact:
        if f >= 2:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["product_id"]: (r["component_id"], r["component_size"])
           for r in shop.co_purchase_components(spark, tables).collect()}
    assert got == want


def test_itemsets_match_level_wise_count(spark, tables):
    rows = duckdb.sql(f"""SELECT session_id, list(DISTINCT product_id) FROM '{tables}/shop_events.parquet'
                          WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL
                          GROUP BY session_id""").fetchall()
    baskets = [frozenset(items) for _, items in rows]
    need = max(2, math.ceil(0.002 * len(baskets)))
    want = {}
    level = {frozenset([p]) for b in baskets for p in b}
    size = 1
    while level:
        counts = {s: sum(1 for b in baskets if s <= b) for s in level}
        keep = {s: c for s, c in counts.items() if c >= need}
        want.update({tuple(sorted(s)): c for s, c in keep.items()})
        size += 1
        items = sorted({p for s in keep for p in s})
        level = {frozenset(c) for c in combinations(items, size)
                 if all(frozenset(x) in keep for x in combinations(c, size - 1))} if size <= 4 else set()
    got = {tuple(r["items"]): r["support"] for r in shop.frequent_itemsets(spark, tables).collect()}
    assert all(len(k) <= 4 for k in got), "itemsets larger than the check covers"
    assert got == want
    for items, _ in got.items():
        assert list(items) == sorted(items)
