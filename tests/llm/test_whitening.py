"""Whitening against numpy, and its exact arithmetic on matrices with known roots."""

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, row string, n string"


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 9)) * np.arange(1, 10)).astype(np.float32).tolist()
    bad = [None, [], [1.0] * 8, [None] + [1.0] * 8, [float("nan")] + [1.0] * 8, [float("-inf")] + [1.0] * 8]
    rows = [(k, v, "x", "y") for k, v in enumerate(vectors + vectors[:100] + bad)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "embedding", components=3).select(
        "row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error").collect()
    x = np.floor(256 * np.array(vectors, float)).astype(int)
    n, sums = len(x), x.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 400 * 3 and {r.n for r in found} == {n}
    for r in found:
        vector, k = x[r.vec_id % 300], -r.component
        assert int(r.deviation) == int(((n * vector - sums) ** 2).sum())
        expected = (vector - sums / n) @ axes[:, k] / np.sqrt(variances[k])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9
        assert abs(r.explained - variances[k] / variances.sum()) < 1e-12 and r.identity_error < 1e-9


def test_tables_without_variance_give_nothing(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]] * 3):
        rows = spark.createDataFrame([(k, v, "", "") for k, v in enumerate(vectors)], SCHEMA)
        assert whitening.whiten(rows, "embedding").count() == 0


def test_only_components_with_variance_count(spark):
    steps = spark.createDataFrame([([k, 2 * k, 5],) for k in range(4)], "steps array<bigint>")
    model = whitening.fit_whitening(steps)
    assert model.components.shape == (1, 3) and abs(model.explained[0] - 1) < 1e-12
    assert np.allclose(abs(model.components[0]), np.array([1, 2, 0]) / 5 ** 0.5, atol=1e-15)


def test_repeated_roots_get_vectors_at_right_angles(spark):
    # two dimensions of equal variance, and large entries that need long integers
    far = 3_000_000_000
    steps = spark.createDataFrame([([a * far, b * far, 1],) for a in (-1, 1) for b in (-1, 1)], "steps array<bigint>")
    model = whitening.fit_whitening(steps)
    assert np.allclose(model.components @ model.components.T, np.identity(2), atol=1e-15)
    assert np.allclose(model.variances, float(far) ** 2) and np.allclose(model.explained, 0.5)


def test_characteristic_polynomial_is_exact(spark):
    rng = np.random.default_rng(2)
    half = rng.integers(-9, 9, (5, 5))
    half[:, 1] = half[:, 0]  # a root at zero
    matrix = (half.T @ half).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    for point in range(-3, 4):
        shifted = np.array(point * np.identity(5, int) - matrix, float)
        value = sum(c * point ** (5 - k) for k, c in enumerate(polynomial))
        assert abs(value - np.linalg.det(shifted)) <= 1e-9 * max(1, abs(value)) + 1e-3
    assert polynomial[5] == 0 and whitening.roots_above(polynomial, 0) == 4
    # (x - 2) ** 2 * (x - 5)
    assert [whitening.roots_above([1, -9, 24, -20], p) for p in (1, 2, 4, 5)] == [3, 1, 1, 0]
    assert [whitening.root_number([1, -9, 24, -20], k, 9) for k in (1, 2, 3)] == [5, 2, 2]


def test_steps_are_whole_and_rounded_down(spark):
    frame = spark.createDataFrame([([0.5, -0.001, -0.0, 1e-9],)], "v array<double>")
    assert frame.select(whitening.whole_steps(F.col("v"))).first()[0] == [128, -1, 0, 0]
