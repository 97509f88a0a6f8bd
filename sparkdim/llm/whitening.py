"""Embedding whitening by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without ever forming it.
Each pass over the vectors multiplies the centred XᵀX by a narrow block Q:
tasks add up their share and Spark sums the shares, so the driver holds two
blocks of dimensions by columns, whatever the number of vectors.  A Chebyshev
recurrence over such passes damps the unwanted end of the spectrum; QR and
Rayleigh-Ritz then turn the block into eigenvector estimates.  This repeats
until the residuals certify the wanted ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdim.llm.topk_search import whole_numbers
from sparkdim.session import stored

COMPONENTS = 4
SCALE = 256
#: Columns that are carried besides the wanted ones; more of them damp faster.
GUARDS = 12
#: Passes that estimate where the spectrum ends.
BOUND_PASSES = 8
#: A filter raises its strongest direction by this factor at most, which keeps the weaker ones in the block.
MOST_GAIN = 1e10
MOST_DEGREE = 16
#: Residuals, as parts of the greatest eigenvalue: the aim, and what is accepted where rounding stops progress.
AIM, ACCEPTED = 1e-14, 1e-11
MOST_FILTERS = 200


@dataclass
class Whitening:
    """What a fit knows: number and sums of the distinct vectors, eigenvectors as columns, eigenvalues, total variance."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def _matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(fit: DataFrame, share: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum over all batches of vectors of ``share(vectors)``, a matrix of dimensions by ``width``."""
    names = [f"c{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = share(_matrix(batch))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, np.ascontiguousarray(total.T))],
                                             ["row", *names])

    rows = fit.select("vector").mapInArrow(add, ", ".join(["row long", *(f"{c} {kind}" for c in names)]))
    table = rows.groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).toPandas().sort_values("row")
    return table[names].to_numpy()


def spectrum_start(times: Callable[[np.ndarray], np.ndarray], dims: int, passes: int = BOUND_PASSES) -> float:
    """An estimate from below of the least eigenvalue, by a few Lanczos steps."""
    q = np.random.default_rng(1).normal(size=dims)
    basis, diagonal, beside = [q / np.linalg.norm(q)], [], []
    for _ in range(min(passes, dims)):
        w = times(basis[-1][:, None])[:, 0]
        diagonal.append(float(w @ basis[-1]))
        held = np.array(basis)
        for _ in range(2):
            w = w - held.T @ (held @ w)
        beside.append(float(np.linalg.norm(w)))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(w / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def chebyshev_filter(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float,
                     top: float) -> np.ndarray:
    """The block after a Chebyshev polynomial of the operator that stays within 1 on [low, high] and grows above."""
    middle, half = (high + low) / 2, (high - low) / 2
    gain = np.arccosh(max(1 + 1e-9, (top - middle) / half))
    degree = int(np.clip(np.log(MOST_GAIN) / gain, 1, MOST_DEGREE))
    before, now = block, (times(block) - middle * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) - middle * now) / half - before
    return now


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], dims: int,
                         wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a positive semidefinite operator, falling, with unit eigenvectors as columns.

    ``times`` multiplies the operator by a block of columns.  Raises an error
    if rounding or a lack of progress keeps the residuals above what is accepted.
    """
    wanted, size = min(wanted, dims), min(dims, wanted + GUARDS)
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, size)))[0]
    low = spectrum_start(times, dims) if size < dims else 0.0
    last = np.inf
    for _ in range(MOST_FILTERS):
        product = times(block)
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        top = max(values[0], 0.0)
        worst = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        if worst <= AIM * top or worst > last / 2 and worst <= ACCEPTED * top or size == dims:
            return values[:wanted], block[:, :wanted]
        last, high = worst, max(values[-1], 1e-12 * top)
        block = np.linalg.qr(chebyshev_filter(times, block, min(low, 0.999 * high), high, top))[0]
    raise ArithmeticError(f"eigenvectors not certified: the largest residual is {worst:.3g}, the greatest eigenvalue {top:.3g}")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct value of column ``vector`` once; None without any.

    ``vector`` is an array of whole numbers, of one length in all rows, below
    2**40 in size.  Components without variance are left out.
    """
    fit = stored(vectors.select("vector").distinct().withColumn("dims", F.size("vector")), "whitening_fit")
    lengths = fit.groupBy("dims").count().limit(2).collect()
    if not lengths:
        return None
    if len(lengths) > 1:
        raise ValueError("vectors must have one length")
    n, dims = lengths[0]["count"], lengths[0]["dims"]
    found = _summed(fit, lambda x: np.stack([x.sum(0), (x.astype(float) ** 2).sum(0)], 1).astype(np.int64), 2, "long")
    sums, squares = found[:, 0], found[:, 1]
    trace = (n * sum(map(int, squares)) - sum(int(s) ** 2 for s in sums)) / n ** 2
    if trace <= 0:
        return Whitening(n, sums, np.zeros((dims, 0)), np.zeros(0), 0.0, 0.0)
    mean = sums / n

    def times(block: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(fit, share, block.shape[1], "double") / n

    values, axes = leading_eigenvectors(times, dims, components)
    kept = values > 1e-12 * trace
    values, axes = values[kept], axes[:, kept]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])])
    scaled = axes / np.sqrt(values)
    error = np.abs(scaled.T @ times(scaled) - np.eye(len(values))).max()
    return Whitening(n, sums, axes, values, trace, float(error))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Project rows (vec_id, vector) on the components of a fit, scaled to unit variance.

    Returns one row per row and component: vec_id, component, n, deviation
    (the exact squared distance from the mean times n squared; null if it
    does not fit 64 bits), whitened, explained and identity_error.
    """
    scaled = model.vectors / np.sqrt(model.values)
    k, n, sums, squares = len(model.values), model.n, model.sums, sum(int(s) ** 2 for s in model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            exact = x if int(np.abs(x).max()) * int(np.abs(sums).max() + n) * x.shape[1] < 1 << 62 else x.astype(object)
            own, across = (exact * exact).sum(1).tolist(), (exact * sums).sum(1).tolist()
            deviation = [n * n * a - 2 * n * b + squares for a, b in zip(own, across)]
            deviation = pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64())
            at = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(at)), pa.array(np.tile(np.arange(k, dtype=np.int32), batch.num_rows)),
                 deviation.take(pa.array(at)), pa.array(((x - sums / n) @ scaled).ravel())],
                ["vec_id", "at", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = rows.select("vec_id", "vector").mapInArrow(project, f"vec_id {kind}, at int, deviation long, whitened double")
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]) if k else F.array(F.lit(0.0))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                        "whitened", F.get(explained, F.col("at")).alias("explained"),
                        F.lit(model.identity_error).alias("identity_error"))


def whitened_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                     components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Whiten all vectors on the leading components of their covariance; see :func:`whiten` for the columns.

    Entries become floor(scale * entry).  The covariance is that of the
    distinct vectors, so copies do not shift it.  Rows whose vector is null,
    empty, or holds a null or an entry that is not finite take no part; a
    null id is returned like any other, and repeated rows are each answered.
    Other columns are ignored.  No rows come out of an empty table, or if all
    vectors are equal, as there is no component then.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), whole_numbers(F.col(vector), scale).alias("vector"))
    rows = rows.where("vector is not null and size(vector) > 0")
    model = fit_whitening(rows, components)
    if model is None:
        model = Whitening(1, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    return whiten(rows, model)


def embeddings_whitened(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the four leading components, whitened."""
    return whitened_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
