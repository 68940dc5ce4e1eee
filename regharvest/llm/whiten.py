"""Whiten embeddings: project them on their leading principal components, each scaled to variance one.

The components come from subspace iteration. Every product with the covariance matrix is one pass of all tasks over the vectors, which sends
back a small matrix; the covariance matrix itself is never built. Between two Rayleigh-Ritz steps a Chebyshev polynomial of the matrix damps
the part of the spectrum that isn't wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, LongType

from regharvest.storage import materialize

#: Residual of a component, relative to the largest eigenvalue, at which it counts as exact.
TOLERANCE = 1e-14
#: Residuals up to here are accepted once rounding keeps them from falling further.
ACCEPTED = 1e-11
MAX_ROUNDS = 200

#: A component of less variance than this share of the first one's has none: it is rounding.
LEAST_VARIANCE = 1e-12

#: How much more than the wanted ones the first component may grow in one filter, so that the others aren't lost in rounding.
_GROWTH = np.log(1e8)


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all batches of vectors; an array of no more entries than fit on the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(b.column(0))) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(len(cells), cells["value"].to_numpy().dtype)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out


def least_eigenvalue(apply: Callable[[np.ndarray], np.ndarray], dims: int, steps: int = 10) -> float:
    """A lower bound of the spectrum from a few Lanczos steps: the smallest Ritz value less its residual."""
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((dims, 1)))[0]
    products = np.zeros((dims, 0))
    for _ in range(min(steps, dims)):
        products = np.c_[products, apply(basis[:, -1:])]
        rest = products[:, -1] - basis @ (basis.T @ products[:, -1])
        rest -= basis @ (basis.T @ rest)
        norm = np.linalg.norm(rest)
        if norm <= 1e-12 * np.abs(products).max(initial=0):
            break
        basis = np.c_[basis, rest / norm]
    basis = basis[:, : products.shape[1]]
    return max(0.0, float(np.linalg.eigvalsh(basis.T @ products)[0] - norm))


def chebyshev(apply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``block``: small on eigenvalues from ``low`` to ``high``, growing fast above.

    ``product`` is the matrix times ``block``, ``top`` the largest eigenvalue. The degree is as high as rounding allows.
    """
    centre, half = (high + low) / 2, max((high - low) / 2, 1e-10 * top)
    reach = (top - centre) / half
    degree = int(np.clip(_GROWTH / np.arccosh(max(reach, 1 + 1e-9)), 1, 12))
    # divided by the polynomial's value at ``top``, which keeps numbers small
    scale = first = 1 / reach
    before, now = block, (product - centre * block) * first / half
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (apply(now) - centre * now) * 2 * following / half - scale * following * before
        scale = following
    return now


def leading_components(apply: Callable[[np.ndarray], np.ndarray], dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix without negative ones, and their unit eigenvectors as columns.

    ``apply`` multiplies the matrix by a block of columns. Rounds go on until every component's residual certifies it.
    """
    size = min(dims, count + max(16, count // 2))
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, size)))[0]
    low, last = None, np.inf
    for _ in range(MAX_ROUNDS):
        product = apply(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:count].max() / max(values[0], 1e-300)
        if values[0] <= 0 or residual <= TOLERANCE or (residual <= ACCEPTED and residual > last / 2):
            return np.maximum(values[:count], 0), block[:, :count]
        low, last = least_eigenvalue(apply, dims) if low is None else low, residual
        block = np.linalg.qr(chebyshev(apply, block, product, low, values[-1], values[0]))[0]
    raise RuntimeError(f"components not exact after {MAX_ROUNDS} rounds: residual {residual:.1e}")


@dataclass
class Whitening:
    """``sums`` and ``n`` give the mean of the fitted vectors; ``values`` and ``components`` (columns) are what was found."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length of a vector, the larger of equally frequent ones; 0 if there is none."""
    sizes = vectors.groupBy(F.size("vector").alias("dims")).count().where("dims > 0").orderBy(F.desc("count"), F.desc("dims"))
    most = sizes.first()
    return most.dims if most else 0


def fit(vectors: DataFrame, count: int) -> Whitening | None:
    """Fit at most ``count`` components to ``vector`` (whole numbers, all of one length). None for no vectors."""
    found = summed(vectors, lambda x: np.r_[len(x), x.sum(0)], "long")
    if not len(found):
        return None
    n, sums = int(found[0]), found[1:]
    centre = lambda x: (n * x - sums) / n

    def apply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            z = centre(x)
            return z.T @ (z @ block)

        return summed(vectors, part).reshape(block.shape) / n

    trace = float(summed(vectors, lambda x: np.square(centre(x)).sum(keepdims=True))[0]) / n
    values, components = leading_components(apply, len(sums), min(count, len(sums)))
    real = values > LEAST_VARIANCE * values[0]
    values, components = values[real], components[:, real]
    error = 0.0
    if len(values):
        scaled = components / np.sqrt(values)

        def covariance(x: np.ndarray) -> np.ndarray:
            w = centre(x) @ scaled
            return w.T @ w

        error = float(np.abs(summed(vectors, covariance).reshape(len(values), -1) / n - np.eye(len(values))).max())
    return Whitening(n, sums, values, components, trace, error)


def deviations(vectors: np.ndarray, fitted: Whitening) -> pa.Array:
    """Squared distance of each vector from the mean, times n squared, exactly."""
    apart = fitted.n * vectors - fitted.sums
    most = int(np.abs(apart).max(initial=0))
    if most * most * max(apart.shape[1], 1) < 1 << 63:
        return pa.array(np.square(apart).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array(np.square(apart.astype(object)).sum(1).tolist(), pa.decimal128(38, 0))


def whiten(vectors: DataFrame, count: int) -> DataFrame:
    """Whitened vectors: ``vec_id``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``vectors``: ``vec_id`` and ``vector``, an array of whole numbers (scale fractions first), so that sums and deviations are exact. Rows
    whose vector is null, holds a null or isn't of the usual length are left out; repeated rows count as often as they occur, and a missing id stays
    missing. ``whitened`` has an entry for each of the ``count`` leading components that has any variance, ``explained`` their shares of all
    variance, ``deviation`` n squared times the squared distance from the mean. ``identity_error`` tells how far the whitened vectors'
    covariance is from the identity.
    """
    whole = materialize(vectors.where(F.forall("vector", lambda x: x.isNotNull())).select("vec_id", F.col("vector").cast("array<long>").alias("vector")))
    same = whole.where(F.size("vector") == usual_length(whole))
    fitted = fit(same, count)
    schema = whole.select("vec_id").schema.add("n", LongType()).add("deviation", DecimalType(38, 0))
    schema = schema.add("whitened", ArrayType(DoubleType())).add("explained", ArrayType(DoubleType())).add("identity_error", DoubleType())
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = fitted.components / np.sqrt(fitted.values)
    shares = (fitted.values / fitted.trace).tolist() if fitted.trace else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = matrix(batch.column(1)), batch.num_rows
            if not rows:
                continue
            places = pa.array(np.arange(rows + 1, dtype=np.int32) * scaled.shape[1])
            white = pa.ListArray.from_arrays(places, pa.array((fitted.centred(x) @ scaled).ravel()))
            same_for_all = [pa.array([v] * rows, k) for v, k in ((fitted.n, pa.int64()), (shares, pa.list_(pa.float64())), (fitted.identity_error, pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), same_for_all[0], deviations(x, fitted), white, *same_for_all[1:]], schema.names)

    return same.mapInArrow(run, schema)
