"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With the centred vectors as rows of X, each step multiplies X by one direction v and X
transposed by the result u, both where the rows lie; only sums of one vector's length
reach the Spark driver. The left vectors u have an entry for every row, so they are never
stored: each is X times a short vector of weights, and every task works out its own part
again. The small bidiagonal matrix that the steps leave has the singular values of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import written
from candlelake.session import configure

SCALE = 256
#: Numbers in one stored block of vectors (256 KB), which bounds what a task holds at once.
BLOCK_NUMBERS = 1 << 15
LOW_BITS = (1 << 32) - 1


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors say: their number and exact sums, the leading components
    (rows) with their variances and shares of the total variance."""
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The vectors (rows) on the components, each in units of its standard deviation."""
        return (x - self.mean) @ self.components.T / np.sqrt(self.variances)

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def quantised(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The usable rows, with ``x``: the vector in whole steps of 1/256, rounded down.

    Rows go whose vector is null, empty, or holds null or non-finite entries. If lengths
    differ, the most common one stays (of equally common ones the greatest)."""
    entry = F.col(column)
    finite = vectors.where(entry.isNotNull() & F.forall(
        entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf"))))
    lengths = finite.where(F.size(entry) > 0).groupBy(F.size(entry).alias("d")).count().orderBy(F.desc("count"), F.desc("d"))
    usual = lengths.first()
    return finite.where(F.size(entry) == (usual["d"] if usual else -1)).withColumn(
        "x", F.transform(entry, lambda c: F.floor(c.cast("double") * SCALE)))


def matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """A batch's vectors as rows of longs."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def distinct_blocks(x: DataFrame) -> DataFrame:
    """Every distinct vector once, packed into blocks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch)
                step = max(1, BLOCK_NUMBERS // rows.shape[1])
                blocks = [rows[k:k + step].astype("<i8").tobytes() for k in range(0, len(rows), step)]
                yield pa.record_batch([pa.array(blocks, pa.binary())], names=["block"])

    return x.select("x").distinct().mapInArrow(pack, "block binary")


def summed(blocks: DataFrame, d: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum over all blocks of what `part` makes of each, added up by Spark. Sums of
    longs are exact."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for raw in batch.column("block"):
                one = part(np.frombuffer(raw.as_buffer(), "<i8").reshape(-1, d))
                total = one if total is None else total + one
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "part"])

    value = F.col("part") if kind == "double" else F.col("part").cast("decimal(38,0)")
    rows = blocks.mapInArrow(partial, f"i long, part {kind}").groupBy("i").agg(F.sum(value).alias("total")).collect()
    return [r["total"] for r in sorted(rows)]


def bidiagonalise(blocks: DataFrame, mean: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Right vectors V (columns) and bidiagonal B with X V = U B, and the trace of X'X.

    All directions are taken unless the rest of the trace shows earlier that no component
    left out can exceed the wanted ones. New vectors are made orthogonal to all before, on
    both sides. Where a direction leads nowhere, which happens when X has a lower rank or
    repeated singular values, the next one starts anew at random, orthogonal to the rest.
    """
    d = len(mean)
    trace = summed(blocks, d, lambda x: np.array([np.square(x - mean).sum()]))[0]
    rng, tiny = np.random.default_rng(0), 1e-13 * np.sqrt(trace)
    right = np.zeros((d, 0))         # V
    weights = np.zeros((d, 0))       # U = X weights
    back = np.zeros((d, 0))          # X'U
    bidiagonal = np.zeros((d, d))

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right @ (right.T @ v)
        return v

    v, beta = orthogonal(rng.standard_normal(d)), 0.0
    v /= np.linalg.norm(v)
    for k in range(d):
        def products(x, v=v, beta=beta, weights=weights):
            x = x - mean
            left = x @ weights
            u = x @ v - (beta * left[:, -1] if beta else 0)
            return np.concatenate([[u @ u], left.T @ u, x.T @ u])

        sums = np.array(summed(blocks, d, products))
        square, overlap, xu = sums[0], sums[1:k + 1], sums[k + 1:]
        alpha = np.sqrt(max(0.0, square - overlap @ overlap))
        right = np.column_stack([right, v])
        if beta:
            bidiagonal[k - 1, k] = beta
        if alpha > tiny:
            bidiagonal[k, k] = alpha
            weight = (v - (beta * weights[:, -1] if beta else 0) - weights @ overlap) / alpha
            xu = (xu - back @ overlap) / alpha
        else:
            weight, xu = np.zeros(d), np.zeros(d)
        weights, back = np.column_stack([weights, weight]), np.column_stack([back, xu])
        if k + 1 == d:
            break
        v = orthogonal(xu)
        beta = float(np.linalg.norm(v))
        if wanted <= k and settled(bidiagonal[:k + 1, :k + 1], beta, trace, wanted):
            break
        if beta <= tiny:
            v, beta = orthogonal(rng.standard_normal(d)), 0.0
        v = orthogonal(v / np.linalg.norm(v))
        v /= np.linalg.norm(v)
    steps = right.shape[1]
    return right, bidiagonal[:steps, :steps], trace


def settled(bidiagonal: np.ndarray, beta: float, trace: float, wanted: int) -> bool:
    """Whether the wanted components are exact to rounding and the directions not yet
    taken have too little variance left to hold a greater one."""
    left, values, _ = np.linalg.svd(bidiagonal)
    return (np.abs(beta * left[-1, :wanted]).max() <= 1e-15 * values[0]
            and trace - np.square(bidiagonal).sum() < values[wanted - 1] ** 2)


def fit(x: DataFrame, wanted: int = 4) -> tuple[Whitening, float] | None:
    """Fit on the distinct vectors in ``x``. Also returns the greatest absolute difference
    between the covariance of the whitened vectors and the identity, measured over all of
    them. Components without variance are left out; None if that leaves no component."""
    first = x.select(F.size("x").alias("d")).first()
    if first is None:
        return None
    d = first["d"]
    blocks = written(distinct_blocks(x), "distinct-vectors").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        exact = [int(s) for s in summed(blocks, d, lambda x: np.concatenate(
            [[len(x)], (x >> 32).sum(axis=0), (x & LOW_BITS).sum(axis=0)]), "long")]
        n, sums = exact[0], [(high << 32) + low for high, low in zip(exact[1:d + 1], exact[d + 1:])]
        right, bidiagonal, trace = bidiagonalise(blocks, np.array([s / n for s in sums]), min(wanted, d))
        _, values, turned = np.linalg.svd(bidiagonal)
        keep = [k for k in range(min(wanted, d)) if values[k] > 1e-12 * values[0]]
        if not keep:
            return None
        components = turned[keep] @ right.T
        components /= np.linalg.norm(components, axis=1, keepdims=True)
        variances = np.square(values[keep])
        model = Whitening(n, sums, components, variances / n, variances / trace)

        def moments(x):
            y = model.apply(x)
            return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

        found, m = np.array(summed(blocks, d, moments)) / n, len(keep)
        covariance = found[m:].reshape(m, m) - np.outer(found[:m], found[:m])
        return model, float(np.abs(covariance - np.eye(m)).max())
    finally:
        blocks.unpersist()


def deviations(x: np.ndarray, model: Whitening) -> list[Decimal]:
    """The sum over dimensions of (n x - S)^2 of each row, exact whatever its size."""
    most = model.n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, model.sums))
    if x.shape[1] * most * most >= 1 << 63:
        x = x.astype(object)
    return [Decimal(int(v)) for v in np.square(model.n * x - np.array(model.sums, dtype=x.dtype)).sum(axis=1)]


def whitened(vectors: DataFrame, wanted: int = 4) -> DataFrame:
    """For each usable row of `vectors` (vec_id, embedding) and component: vec_id, component
    (from 1, by falling variance), n (distinct vectors), deviation (n² times the squared
    distance from the mean, exact), whitened, explained (share of the total variance) and
    identity_error.

    Rows whose vector is null, empty, or holds null or non-finite entries go; so do vectors
    of another length than most. Repeated vectors count once in the fit and are all
    returned. An empty table, or one with a single distinct vector, gives no rows.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    x = quantised(vectors.select("vec_id", "embedding")).select("vec_id", "x")
    fitted = fit(x, wanted)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    model, error = fitted
    m = len(model.variances)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch)
            each = pa.array(np.repeat(np.arange(len(x)), m))
            yield pa.record_batch([
                batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)), pa.array(deviations(x, model), pa.decimal128(38, 0)).take(each),
                pa.array(model.apply(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return x.select(F.col("vec_id").cast("long"), "x").mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the four leading whitened components. A deviation that
    no long can hold is null."""
    configure(spark)
    return whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumn(
        "deviation", F.expr("try_cast(deviation as long)"))
