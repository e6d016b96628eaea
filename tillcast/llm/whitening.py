"""Whitened embeddings from the exact characteristic polynomial of their integer scatter."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

#: Significant bits of an eigenvalue.
PRECISION = 80


def complete(vectors: str, size: int | None = None) -> F.Column:
    """Whether a vector is there, has ``size`` entries if that is given, and all of them are finite numbers."""
    fine = F.col(vectors).isNotNull() & F.forall(vectors, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(fine & (F.size(vectors) == size) if size is not None else fine, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3,215,031,751."""
    if n % 2 == 0:
        return n == 2
    d, s = n - 1, 0
    while d % 2 == 0:
        d, s = d // 2, s + 1
    return all(any(pow(a, d << r, n) == n - 1 for r in range(s)) or pow(a, d, n) == 1 for a in (2, 3, 5, 7))


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2^31, largest first, whose product exceeds ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(square: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo p of det(xI - square), from the constant on, by way of the matrix's Hessenberg form."""
    h, n = square.copy(), len(square)
    for k in range(n - 2):
        filled = np.flatnonzero(h[k + 1:, k])
        if not len(filled):
            continue
        pivot = k + 1 + filled[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    polynomials = np.zeros((n + 1, n + 1), np.int64)
    polynomials[0, 0] = 1
    for m in range(1, n + 1):
        grown = np.append(0, polynomials[m - 1, :-1]) - h[m - 1, m - 1] * polynomials[m - 1] % p
        below = 1
        for i in range(m - 1, 0, -1):
            below = below * int(h[i, i - 1]) % p
            if not below:
                break
            grown -= int(h[i - 1, m - 1]) * below % p * polynomials[i - 1] % p
        polynomials[m] = grown % p
    return polynomials[n]


def characteristic_polynomial(spark: SparkSession, square: list[list[int]]) -> list[int]:
    """Exact coefficients of det(xI - M), from the constant on, for an integer M without negative eigenvalues.

    Every prime is a task's work; the Chinese remainder theorem joins their results. For
    such an M the size of each coefficient is bounded by its trace.
    """
    n, trace = len(square), sum(square[k][k] for k in range(len(square)))
    bound = 2 * max(math.comb(n, k) * (trace // n + 1) ** k for k in range(n + 1))
    primes = primes_beyond(bound)
    whole = np.array(square, object)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([polynomial_modulo((whole % p).astype(np.int64), p).tolist()])], ["p", "c"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(reduced, "p long, c array<long>").collect()
    product = math.prod(primes)
    total = [0] * (n + 1)
    for r in found:
        rest = product // r.p
        unit = rest * pow(rest, -1, r.p)
        total = [(t + unit * c) % product for t, c in zip(total, r.c)]
    return [c - product if 2 * c > product else c for c in total]


def roots_above(polynomial: list[int], x: int, scale: int) -> int:
    """How many roots exceed x / 2^scale, each with its multiplicity, if all roots are real.

    These are the sign changes in the coefficients of the polynomial shifted by that number.
    """
    n = len(polynomial) - 1
    shifted = [c << scale * (n - k) for k, c in enumerate(polynomial)]
    for low in range(n):
        for k in range(n - 1, low - 1, -1):
            shifted[k] += x * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value_sign(polynomial: list[int], x: int, scale: int) -> int:
    total = 0
    for k, c in enumerate(reversed(polynomial)):
        total = total * x + (c << scale * k)
    return (total > 0) - (total < 0)


def largest_roots(polynomial: list[int], most: int, top: int) -> list[tuple[int, int]]:
    """The ``most`` largest positive roots, each as (x, scale) for x / 2^scale; all roots are real and below ``top``.

    Halving isolates each root by counting those above the middle, and goes on by the
    polynomial's sign once a root is alone, until it has ``PRECISION`` bits.
    """
    positive = len(polynomial) - 1 - next(k for k, c in enumerate(polynomial) if c)
    found: list[tuple[int, int]] = []
    waiting = [(0, top, 0, positive, 0)]  # bounds, scale, roots above the lower and above the upper bound
    while waiting:
        low, high, scale, above_low, above_high = waiting.pop()
        while True:
            if above_high >= most or above_low == above_high:
                break
            if low.bit_length() >= PRECISION or scale > 64 * PRECISION:
                found += [(low + high, scale + 1)] * (above_low - above_high)
                break
            if high - low < 2:
                low, high, scale = 2 * low, 2 * high, scale + 1
            middle = (low + high) // 2
            if above_low - above_high == 1 and low:
                sign = value_sign(polynomial, middle, scale)
                # Beyond all roots the value is positive; each root above turns the sign once.
                above = above_low if sign * (-1) ** above_high < 0 else above_high
            else:
                above = roots_above(polynomial, middle, scale)
            if above == above_low:
                low = middle
            elif above == above_high:
                high = middle
            else:
                waiting.append((low, middle, scale, above_low, above))
                low, above_low = middle, above
    return sorted(found, key=lambda r: r[0] / 2 ** r[1] if r[1] < 900 else 0.0, reverse=True)[:most]


def components(square: list[list[int]], eigenvalues: list[tuple[int, int]]) -> np.ndarray:
    """Unit eigenvectors in rows, by inverse iteration on the null space of M minus each eigenvalue."""
    whole, n = np.array(square, object), len(square)
    pick, found = np.random.default_rng(0), np.zeros((0, len(square)))
    size = float(max(abs(x) for row in square for x in row))
    for x, scale in eigenvalues:
        gap = (whole << scale) - np.diag(np.array([x] * n, object))
        gap = np.array([[float(g / (1 << scale)) if abs(g) < 1 << 900 else float(g >> scale) for g in row] for row in gap]) / size
        vector = pick.normal(size=n)
        for _ in range(5):
            vector = np.linalg.solve(gap + np.eye(n) * 1e-15, vector)
            for _ in range(2):
                vector -= found.T @ (found @ vector)
                vector /= np.linalg.norm(vector)
        found = np.vstack([found, vector])
    return found


def whitened(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 64, most: int = 16) -> DataFrame:
    """Project vectors on their principal components, each scaled to unit variance.

    Entries become whole numbers, floor(``scale`` * entry). The model is fitted on distinct
    vectors: tasks add up exact integer products, whose n-fold minus the products of the sums
    is the scatter, n^2 times the covariance V. Its characteristic polynomial is computed
    exactly, which gives the largest eigenvalues to any precision and the rank without a
    tolerance. Only sums for pairs of dimensions reach the driver.

    Returns one row per vector and component: the identifier, ``component`` (from 1, largest
    eigenvalue e first, at most ``most``), ``n`` distinct vectors, ``deviation`` (the squared
    length of n times the vector minus the sum of all, exact; null beyond a long),
    ``whitened``, ``explained`` (e as a share of V's trace) and ``identity_error`` (largest
    entry of the whitened covariance minus the identity).

    Vectors that are null, have null or non-finite entries, or another length than most,
    are left out. Components without variance are left out too, so equal vectors or an empty
    table give no rows. Repeated rows are all returned but fitted once. Null identifiers are
    kept; other columns of ``df`` are not read.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    sizes = rows.where(complete("vector")).groupBy(F.size("vector").alias("size")).count().where("size > 0")
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    result = StructType([
        StructField(id_column, rows.schema["id"].dataType), StructField("component", IntegerType()), StructField("n", LongType()),
        StructField("deviation", LongType()), *(StructField(c, DoubleType()) for c in ("whitened", "explained", "identity_error"))])
    if usual is None:
        return spark.createDataFrame([], result)
    d = usual["size"]
    rows = rows.where(complete("vector", d))
    upper = np.triu_indices(d)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            whole = np.floor(scale * matrix(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in whole + 0.0], pa.binary())], ["x"])

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + d + len(upper[0]), object)
        for batch in (b for b in batches if len(b)):
            x = np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, d)
            if not np.abs(x).max() ** 2 * len(x) < 2**53:  # Beyond that, doubles would round the sums.
                x = np.array([[int(v) for v in row] for row in x], object)
            total += np.array([len(x), *(int(v) for v in x.sum(axis=0)), *(int(v) for v in (x.T @ x)[upper])], object)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array([str(v) for v in total])], ["place", "amount"])

    sums = (
        rows.select("vector").mapInArrow(packed, "x binary").distinct().mapInArrow(multiplied, "place long, amount string")
        .groupBy("place").agg(F.collect_list("amount").alias("amounts")).collect()
    )
    exact = [0] * len(sums)
    for r in sums:
        exact[r.place] = sum(map(int, r.amounts))
    n, total = exact[0], exact[1:d + 1]
    square = [[0] * d for _ in range(d)]
    for i, j, s in zip(*upper, exact[d + 1:]):
        square[i][j] = square[j][i] = n * s - total[i] * total[j]
    trace = sum(square[k][k] for k in range(d))
    if not trace:
        return spark.createDataFrame([], result)
    found = largest_roots(characteristic_polynomial(spark, square), most, trace + 1)
    eigenvalues = np.array([x / (1 << s) for x, s in found])
    vectors = components(square, found)
    # In units of the vectors: the scatter is n^2 times the covariance.
    axes = vectors * (n / np.sqrt(eigenvalues))[:, None]
    covariance = np.array([[float(x / n**2) for x in row] for row in square])
    error = float(np.abs(axes @ covariance @ axes.T - np.eye(len(axes))).max())
    share = eigenvalues / trace
    mean = np.array([t / n for t in total])
    small = max(map(abs, total)) < 2**62

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(axes)
        for batch in (b for b in batches if len(b)):
            x = np.floor(scale * matrix(batch.column(1)))
            if small and n * np.abs(x).max() < 2**62 and d * (n * np.abs(x - mean).max() + 1) ** 2 < 2**62:
                away = n * x.astype(np.int64) - np.array(total, np.int64)
                deviation = pa.array((away * away).sum(axis=1))
            else:
                lengths = [sum((n * int(v) - t) ** 2 for v, t in zip(row, total)) for row in x]
                deviation = pa.array([v if v < 2**63 else None for v in lengths], pa.int64())
            each = np.repeat(np.arange(len(x)), k)
            many = len(each)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(many, n)),
                deviation.take(pa.array(each)), pa.array(((x - mean) @ axes.T).ravel()), pa.array(np.tile(share, len(x))), pa.array(np.full(many, error)),
            ], result.names)

    return rows.mapInArrow(projected, result)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first 16 whitened components of every vector in ``embeddings``, in steps of 1/64."""
    return whitened(spark.read.parquet(f"{tables}/embeddings.parquet"))
