"""Merkle proofs against trees built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from eventlens.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """Root of some digests, and the siblings of each one on its way up."""
    paths, level = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(level) > 1:
        above = []
        for k in range(0, len(level), 3):
            run = level[k:k + 3]
            for at, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1:])))
            above.append((sha("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        level = above
    return level[0][0], paths


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [3, 1, 4], [100, 1, 7, 28, 82]])
def test_proofs_match_plain_trees(spark, sizes):
    names, pick = [None, "", "a", "z", "ä"], random.Random(1)
    rows = [(name, pick.choice([None, k // 2]), f"{name}{k % 40}") for name, n in zip(names, sizes) for k in range(n)]
    frame = spark.createDataFrame(rows, "source string, id bigint, path string").repartition(3)
    leaves = frame.withColumn("leaf", F.sha2("path", 256))
    found = manifest.prove_rows(leaves, "source", "id").select(
        "row.source", "row.id", "row.path", "subroot", "root", manifest.proof_digest(F.col("path")),
        manifest.fold(F.col("row.leaf"), F.col("path")))
    groups = [sorted((r for r in rows if r[0] == name), key=lambda r: (r[1] is not None, r[1] or 0, sha(r[2])))
              for name in names[:len(sizes)]]
    below = [tree([sha(r[2]) for r in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in below])
    expected = [(*row, subroot, root, sha("".join(a + b for a, b in path + top)), root)
                for group, (subroot, paths), top in zip(groups, below, tops) for row, path in zip(group, paths)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], "source string, id bigint, leaf string")
    assert manifest.prove_rows(empty, "source", "id").collect() == []


def test_row_digests_tell_values_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), ("ä", "-")]
    frame = spark.createDataFrame(rows, "a string, b string")
    digests = [r[0] for r in frame.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert len(set(digests)) == len(rows)
    assert digests[0] == sha("2:ab1:c") and digests[3] == sha("-0:") and digests[5] == sha("2:ä1:-")
