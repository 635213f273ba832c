"""Whitening of vectors by their leading principal components.

Spark sums what the covariance needs; the covariance itself has as many rows as a vector
has components, so its eigenvalues are found on the driver. How many of them lie above a
number is known without finding any: subtract the number from the diagonal, factor the
matrix as L D L', and count positive pivots. A turn of the axes, which changes no
eigenvalue, first clears all but three diagonals, so that a count takes a few operations
a row. Counts slice the spectrum until one eigenvalue is alone in an interval. Rayleigh
quotient iteration then closes in on it, with three times as many right digits in each
step, and two last counts prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm.sampling import stored, table


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal of a symmetric matrix, turned until all but it and the places beside it are zero, and these."""
    a, beside = matrix.copy(), np.zeros(max(len(matrix) - 1, 0))
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        beside[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= beside[k]
        if size := np.linalg.norm(mirror):
            mirror /= size
            rest = a[k + 1:, k + 1:]
            across = rest @ mirror
            across -= (mirror @ across) * mirror
            rest -= 2 * (np.outer(mirror, across) + np.outer(across, mirror))
    if len(a) > 1:
        beside[-1] = a[-1, -2]
    return np.diag(a).copy(), beside


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive pivots of the shifted matrix as L D L'."""
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), 1e-290)
    pivot, found = np.inf, 0
    for own, square in zip((diagonal - shift).tolist(), [0.0, *(beside ** 2).tolist()], strict=True):
        pivot = own - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        found += pivot > 0
    return found


def _refined(matrix: np.ndarray, low: float, high: float, earlier: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue between ``low`` and ``high`` and its unit vector, orthogonal to the ``earlier`` ones."""
    scale = float(np.abs(matrix).max()) or 1.0
    eye, vector, value = np.eye(len(matrix)), start, (low + high) / 2
    for step in range(50):
        shifted = matrix - value * eye
        try:
            found = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            found = np.linalg.solve(shifted + np.finfo(float).eps * scale * eye, vector)
        for _ in range(2):
            found = found / np.linalg.norm(found)
            found -= earlier.T @ (earlier @ found)
        vector = found / np.linalg.norm(found)
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) <= 8 * len(matrix) * np.finfo(float).eps * scale:
            return quotient, vector
        # The first steps keep the middle of the interval; a quotient outside belongs to another eigenvalue.
        value = quotient if step > 1 and low <= quotient <= high else (low + high) / 2
    return quotient, vector


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    n, k = len(matrix), min(k, len(matrix))
    reach = float(np.abs(matrix).sum(axis=1).max()) * 1.001 or 1.0
    closest = 64 * n * np.finfo(float).eps * reach
    slim = tridiagonal(matrix)
    known = {-reach: n, reach: 0}  # counts so far; each also narrows the intervals of others

    def count(at: float) -> int:
        if at not in known:
            known[at] = count_above(*slim, at)
        return known[at]

    values, vectors, random = [], np.zeros((0, n)), np.random.default_rng(0)
    for number in range(1, k + 1):
        low = max(x for x, above in known.items() if above >= number)
        high = min(x for x, above in known.items() if above < number)
        parts = 0
        while high - low > closest:
            alone = count(low) - count(high) == 1
            if alone:
                value, vector = _refined(matrix, low, high, vectors, random.standard_normal(n))
                near = min(closest, (high - low) / 4)
                if low <= value <= high and count(value - near) >= number > count(value + near):
                    break
            parts += 1
            middle = (low + high) / 2
            low, high = (middle, high) if count(middle) >= number else (low, middle)
        else:
            # Equal eigenvalues, to rounding: any vectors of theirs at right angles will do.
            value, vector = _refined(matrix, low, high, vectors, random.standard_normal(n))
        values.append(value)
        vectors = np.r_[vectors, vector[None]]
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], vectors[order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``of`` gives for many at once, summed in each task first."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                own = of(_matrix(batch.column("x")))
                held = own if held is None else held + own
        if held is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(held.size, dtype=np.int32), "value": held.ravel()})

    rows = vectors.select("x").mapInArrow(partial, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in rows.orderBy("cell").collect()])


def _covariance(vectors: DataFrame, n: int, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of the centred vectors that ``of`` gives, with divisor ``n``."""
    def products(x: np.ndarray) -> np.ndarray:
        centred = of(x)
        return centred.T @ centred

    total = _total(vectors, products, "double").reshape(width, width) / n
    return (total + total.T) / 2


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sums of squares of ``n * x - sums``, exact; null beyond 64 bits."""
    most = max(abs(n * int(x.max()) - int(sums.min())), abs(n * int(x.min()) - int(sums.max())))
    if most ** 2 * x.shape[1] < 2**63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1).tolist()
    return [value if value < 2**63 else None for value in exact]


def whitened(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each vector's coordinates on the leading components, scaled to a variance of one.

    ``vectors`` has vec_id and x, an array of long. Returns for each row and component, from 1 by
    falling variance: vec_id, component, n (vectors), deviation (sum of squares of n * x less
    the sum of all x, exact; null if it has more than 64 bits), whitened, explained (the component's
    share of the variance) and identity_error, the largest entry of the results' covariance
    less the identity. Vectors of another length than most are left out. Components without
    variance are left out too, so equal vectors or a single one give no rows. Rows with the
    same vec_id are vectors of their own.
    """
    spark, schema = vectors.sparkSession, ("vec_id long, component int, n long, deviation long, whitened double, "
                                           "explained double, identity_error double")
    sizes = vectors.where("x IS NOT NULL AND size(x) > 0").groupBy(F.size("x").alias("width")).count()
    common = sizes.orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], schema)
    n, width = common["count"], common.width
    fit = vectors.where(F.size("x") == width)
    sums = _total(fit, lambda x: x.sum(axis=0), "long").astype(np.int64)
    mean = sums / n
    covariance = _covariance(fit, n, width, lambda x: x - mean)
    values, directions = leading(covariance, components)
    kept = values > width * np.finfo(float).eps * max(values.max(), 0.0) * 16
    values, directions = values[kept], directions[kept]
    if not len(values):
        return spark.createDataFrame([], schema)
    project = directions.T / np.sqrt(values)
    centre = _total(fit, lambda x: ((x - mean) @ project).sum(axis=0), "double") / n
    error = float(np.abs(_covariance(fit, n, len(values), lambda x: (x - mean) @ project - centre) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            rows, k = len(x), len(values)
            every = np.repeat(np.arange(rows), k)
            deviation = pa.array(_deviations(x, n, sums), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(every)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), rows),
                "n": np.full(rows * k, n), "deviation": deviation.take(pa.array(every)), "whitened": ((x - mean) @ project).ravel(),
                "explained": np.tile(explained, rows), "identity_error": np.full(rows * k, error)})

    return fit.select(F.col("vec_id").cast("long"), "x").mapInArrow(placed, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their 32 leading components, each entry first rounded down to a 64th.

    Vectors that are null or hold null or non-finite entries are left out.
    """
    usable = table(spark, data_dir, "embeddings").where(
        "embedding IS NOT NULL AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))")
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("long") + 1_000_000)
    return whitened(stored(usable.select("vec_id", steps.alias("x")), "stepped-vectors"))
