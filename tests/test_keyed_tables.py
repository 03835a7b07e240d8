"""Keyed tables: deltas, snapshots, replays and null keys give the same current state."""

import tempfile

import pytest

from eventlens.sources import keyed_tables

# made-up keyed rows for the test, with a null key
BATCHES = [
    [("a", 1), ("b", 2)],
    [("a", 5), (None, 7)],
    [("c", 1)],
    [(None, 8), ("b", 0)],
    [("a", 2)],
]


@pytest.mark.parametrize("every", [1, 2, 10])
def test_upsert_and_add_with_compaction_and_replay(spark, every):
    up, add = tempfile.mkdtemp(prefix="kt-up-"), tempfile.mkdtemp(prefix="kt-add-")
    for bid, rows in enumerate(BATCHES):
        df = spark.createDataFrame(rows, "k string, v bigint")
        keyed_tables.upsert_version(df, up, ["k"], bid, compact_every=every)
        keyed_tables.add_version(df, add, ["k"], ["v"], bid, compact_every=every)
        if bid == 3:  # the same batch written again, as after a restart
            keyed_tables.upsert_version(df, up, ["k"], bid, compact_every=every)
            keyed_tables.add_version(df, add, ["k"], ["v"], bid, compact_every=every)
    latest, sums = {}, {}
    for rows in BATCHES:
        for k, v in rows:
            latest[k] = v
            sums[k] = sums.get(k, 0) + v
    assert {r["k"]: r["v"] for r in keyed_tables.read_current(spark, up).collect()} == latest
    assert {r["k"]: r["v"] for r in keyed_tables.read_current(spark, add).collect()} == sums
    if every == 10:
        assert keyed_tables.committed_batches(spark, up, "delta") == [1, 2, 3, 4]
