"""Whitening of embeddings on their principal components, from exact integers.

Entries are taken as whole 256ths, so the scatter matrix is a matrix of integers
and Spark can sum it up exactly in any order. Its characteristic polynomial is
exact as well: tasks reduce the matrix to Hessenberg form modulo one prime each,
and the remainders are put together again. A symmetric matrix has real roots only,
so the sign changes of the shifted polynomial count the roots above any point,
which isolates the largest ones. Inverse iteration in long decimals then gives
their vectors.

What reaches the driver grows with the square of the dimension, never with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_run_dir, ship_by_value

SCALE = 256
PRIMES_BELOW = 2 ** 31  # products of two remainders fit 64 bits
ROOT_BITS = 64          # roots are isolated to this share of the trace


@dataclass
class Whitening:
    """Principal components of ``n`` distinct vectors, the strongest first."""

    n: int
    sums: list[int]         # per dimension
    components: np.ndarray  # (components, dimensions), unit vectors
    variances: np.ndarray   # along the components
    explained: np.ndarray   # their shares of the whole variance

    def project(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sums over dimensions of ``(n * x - sums) ** 2``."""
        sums = np.array(self.sums, object)
        squares, products = _product(x, x, "rd,rd->r"), _product(x, sums, "rd,d->r")
        return [self.n ** 2 * int(s) - 2 * self.n * int(p) + int((sums ** 2).sum())
                for s, p in zip(squares, products, strict=True)]


def whole_steps(vector: Column) -> Column:
    """Entries in whole 256ths, rounded down; null if the vector or an entry is null or not finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def fit_whitening(steps: DataFrame, components: int = 4) -> Whitening | None:
    """Whitening of the distinct vectors in the only column of ``steps``; None without any variance.

    All vectors must have one length. Only components with some variance count.
    """
    spark = steps.sparkSession
    dims = steps.select(F.size(steps.columns[0]).alias("d")).agg(F.max("d")).first()[0]
    if not dims:
        return None
    sums = np.zeros((dims + 1, dims + 1), object)
    for i, j, value in (steps.mapInArrow(_partial_products, "i int, j int, value decimal(38,0)")
                        .groupBy("i", "j").agg(F.sum("value")).collect()):
        sums[i, j] = sums[j, i] = int(value)
    n, totals = sums[0, 0], sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(totals, totals)
    polynomial = characteristic_polynomial(spark, scatter)
    trace = int(np.trace(scatter))
    more_bits = max(0, ROOT_BITS - trace.bit_length())
    finer = [c << more_bits * k for k, c in enumerate(polynomial)]
    count = min(components, roots_above(finer, 0))
    if not count:
        return None
    vectors: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = 40 + len(str(trace))
        matrix = np.vectorize(Decimal, otypes=[object])(scatter)
        for k in range(1, count + 1):
            root = Decimal(root_number(finer, k, trace << more_bits)) / 2 ** more_bits
            vectors.append(null_vector(matrix - root * np.identity(dims, int), vectors))
        strengths = [v @ matrix @ v for v in vectors]
        return Whitening(n, [int(t) for t in totals], np.array(vectors, float),
                         np.array([s / n ** 2 for s in strengths], float), np.array([s / trace for s in strengths], float))


def whiten(rows: DataFrame, vector_col: str, components: int = 4) -> DataFrame:
    """``row, component, n, deviation, whitened, explained, identity_error`` per row and component.

    ``row`` holds the columns of ``rows``. The whitening is fitted on each distinct
    vector once. ``identity_error`` is the largest difference between the covariance
    of the whitened vectors and the identity. Vectors that are null or hold null or
    non-finite entries are left out, and so are vectors shorter than the longest.
    Without any variance, as for one vector or an empty table, the result is empty.
    """
    spark = rows.sparkSession
    stepped = rows.select(F.struct("*").alias("row"), whole_steps(F.col(vector_col)).alias("steps"))
    path = f"{new_run_dir(spark, 'whitening')}/distinct"
    stepped.where("steps is not null").select("steps").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    longest = distinct.agg(F.max(F.size("steps"))).first()[0] or 0
    same_length = distinct.where(F.size("steps") == longest)
    model = fit_whitening(same_length, components)
    found = "deviation decimal(38,0), whitened array<double>"
    if model is None:
        model = Whitening(0, [], np.empty((0, longest)), np.empty(0), np.empty(0))
    size = len(model.variances)

    @F.pandas_udf(found)
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            x = np.array(vectors.tolist(), np.int64).reshape(len(vectors), longest)
            yield pd.DataFrame({"deviation": [Decimal(d) for d in model.deviations(x)],
                                "whitened": list(model.project(x))})

    error = 0.0
    if size:
        spread = same_length.select(place("steps").alias("found")).select("found.whitened")
        pairs = [(i, j) for i in range(size) for j in range(i, size)]
        covariances = spread.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs, strict=True))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (stepped.where((F.size("steps") == longest) & F.lit(size > 0))
            .select("row", place("steps").alias("found"))
            .select("row", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
            .select("row", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))


def _product(a: np.ndarray, b: np.ndarray, indices: str) -> np.ndarray:
    """Exact sums of products: in floating point while all sums stay whole there, else in long integers."""
    if int(abs(a).max(initial=0)) * int(abs(b).max(initial=0)) * max(*a.shape, *b.shape) < 2 ** 53:
        return np.einsum(indices, a.astype(float), b.astype(float), optimize=True)
    return np.einsum(indices, a.astype(object), b.astype(object))


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of every two dimensions; dimension 0 is always 1, for the count and the sums."""
    total = None
    for batch in batches:
        if batch.num_rows:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            x = np.column_stack([np.ones(len(x), np.int64), x])
            products = _product(x, x, "ri,rj->ij")
            total = sum_of(total, products)
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "value"])


def sum_of(total: np.ndarray | None, products: np.ndarray) -> np.ndarray:
    whole = np.vectorize(int, otypes=[object])(products)
    return whole if total is None else total + whole


def primes(count: int) -> list[int]:
    """The largest primes below ``PRIMES_BELOW``."""
    limit = int(PRIMES_BELOW ** 0.5) + 1
    sieve = np.ones(limit, bool)
    sieve[:2] = False
    for q in range(2, int(limit ** 0.5) + 1):
        sieve[q * q::q] &= not sieve[q]
    small, found, p = np.flatnonzero(sieve), [], PRIMES_BELOW - 1
    while len(found) < count:
        if (p % small).all():
            found.append(p)
        p -= 2
    return found


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x - scatter)``, highest power first, for a scatter matrix of integers.

    No eigenvalue is negative, so the signs alternate and the mean eigenvalue bounds the sizes.
    """
    dims = len(scatter)
    bound = (int(np.trace(scatter)) // dims + 2) ** dims
    dealt = primes(bound.bit_length() // (PRIMES_BELOW.bit_length() - 2) + 1)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "remainders": [
                polynomial_modulo((scatter % p).astype(np.int64), p) for p in map(int, batch["p"])]})

    parts = min(len(dealt), spark.sparkContext.defaultParallelism)
    rows = (spark.createDataFrame([(p,) for p in dealt], "p bigint").repartition(parts)
            .mapInPandas(reduce, "p bigint, remainders array<bigint>").collect())
    signs = np.array([(-1) ** k for k in range(dims + 1)], object)
    sizes, product = np.zeros(dims + 1, object), 1
    for p, remainders in rows:
        sizes += product * ((signs * np.array(remainders, object) - sizes) * pow(product, -1, p) % p)
        product *= p
    return [int(c) for c in signs * sizes]


def polynomial_modulo(h: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial modulo a prime, highest power first, by way of a Hessenberg matrix."""
    dims = len(h)
    for k in range(dims - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        swap = [k + 1 + below[0], k + 1]
        h[swap[::-1]] = h[swap]
        h[:, swap[::-1]] = h[:, swap]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    # row m is the polynomial of the first m rows and columns, lowest power first
    leading = np.zeros((dims + 1, dims + 1), np.int64)
    leading[0, 0] = 1
    chain = np.empty(0, np.int64)  # products of the entries below the diagonal, up to the last one
    for m in range(dims):
        if m:
            chain = np.append(chain, 1) * h[m, m - 1] % p
        weights = np.append(h[:m, m] * chain % p, h[m, m])
        leading[m + 1, 1:] = leading[m, :-1]
        leading[m + 1] = (leading[m + 1] - (weights[:, None] * leading[:m + 1] % p).sum(axis=0)) % p
    return leading[dims, ::-1]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with real roots only lie above a point, repeated ones included."""
    shifted, rest = [], polynomial
    while rest:
        rest = list(accumulate(rest, lambda value, c: value * point + c))
        shifted.append(rest.pop())
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def root_number(polynomial: list[int], k: int, highest: int) -> int:
    """The ``k``-th largest root, rounded up."""
    low, high = 0, highest
    while low < high:
        middle = (low + high) // 2
        if roots_above(polynomial, middle) < k:
            high = middle
        else:
            low = middle + 1
    return low


def null_vector(matrix: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Unit vector that a nearly singular matrix of decimals maps closest to zero, at right angles to others."""
    dims, lu = len(matrix), matrix.copy()
    order = np.arange(dims)
    tiny = max(abs(matrix).max(), Decimal(1)).scaleb(-35)
    for k in range(dims):
        swap = [k + int(np.argmax(abs(lu[k:, k]))), k]
        lu[swap[::-1]], order[swap[::-1]] = lu[swap], order[swap]
        lu[k, k] = lu[k, k] or tiny
        lu[k + 1:, k] /= lu[k, k]
        lu[k + 1:, k + 1:] -= np.outer(lu[k + 1:, k], lu[k, k + 1:])
    start = np.random.default_rng(len(others)).standard_normal(dims)  # another one for every repeated root
    vector, before = np.array([Decimal(v) for v in start], object), None
    for _ in range(200):
        solved = vector[order]
        for k in range(dims):
            solved[k] -= lu[k, :k] @ solved[:k] if k else 0
        for k in reversed(range(dims)):
            solved[k] = (solved[k] - (lu[k, k + 1:] @ solved[k + 1:] if k + 1 < dims else 0)) / lu[k, k]
        for other in others:
            solved = solved - (solved @ other) * other
        vector = solved / (solved @ solved).sqrt()
        if before is not None and 1 - abs(vector @ before) < Decimal("1e-36"):
            break
        before = vector
    return vector


ship_by_value(__name__)
