"""Whitening of embeddings: coordinates along the main directions, each with unit variance.

Entries are rounded to sixty-fourths and held as whole numbers, so that equal vectors are equal and
count once.  Spark sums the covariance in tasks; only a matrix of the vectors' dimension, whatever the
number of vectors, reaches the driver, where :mod:`.spectrum` finds the directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .spectrum import leading_eigenpairs
from .storage import stored

COMPONENTS = 16
STEPS, OFFSET = 64, 1_000_000  # steps in a unit, and the whole number that stands for zero
# Vectors handled at once.
ROWS = 4_096
_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def _blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and vectors of each run of packed vectors of one length."""
    for low in range(0, len(column), ROWS):
        part = column.slice(low, ROWS).to_pylist()
        yield low, np.frombuffer(b"".join(part), "<i8").reshape(len(part), -1)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and `x`, the packed whole numbers floor(64 * entry) + 1,000,000 of each embedding.

    Embeddings that are null, empty or hold an entry that is null, not finite or beyond 64-bit whole numbers are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                part = batch.slice(low, ROWS)
                column = part.column(1)
                size = column.value_lengths().fill_null(0).to_numpy()
                entries = column.flatten().cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
                scaled = np.floor(entries * STEPS)
                fine = np.abs(scaled) < 2.0 ** 62
                end = size.cumsum()
                bad = np.concatenate([[0], (~fine).cumsum()])
                keep = np.flatnonzero((size > 0) & (bad[end] == bad[end - size]))
                raw = (np.where(fine, scaled, 0).astype("<i8") + OFFSET).tobytes()
                packed = [raw[8 * (end[i] - size[i]):8 * end[i]] for i in keep]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(keep)), pa.array(packed, pa.binary())], names=["vec_id", "x"])

    ready = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return ready.mapInArrow(run, "vec_id long, x binary")


def _summed(points: DataFrame, part, dtype: str) -> np.ndarray:
    """The sum over all vectors of `part(vectors)`, a matrix for each block; its rows are added up in tasks."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, block in _blocks(batch.column(0)):
                total = part(block) if total is None else total + part(block)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([row.tobytes() for row in total], pa.binary())],
                                             names=["i", "row"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[i] = total.get(i, 0) + np.frombuffer(row, dtype)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([r.tobytes() for r in total.values()], pa.binary())],
                                         names=["i", "row"])

    found = points.select("x").mapInArrow(sums, "i int, row binary").repartition("i").mapInArrow(merged, "i int, row binary").collect()
    return np.stack([np.frombuffer(r["row"], dtype) for r in sorted(found, key=lambda r: r["i"])])


def _deviations(block: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of (n x - S)^2; null where 64 bits do not hold one."""
    mean = sums // n
    near, rest = block - mean, sums - n * mean
    rough = ((near.astype(np.float64) * n - rest) ** 2).sum(axis=1)
    if rough.max() < 2.0 ** 62:
        return ((near * n - rest) ** 2).sum(axis=1).tolist()
    exact = [sum((int(a) * n - int(b)) ** 2 for a, b in zip(row, rest)) for row in near]
    return [v if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of embeddings (vec_id, embedding): one row for each vector and component.

    Mean and covariance are those of the distinct vectors, n in number.  `component` counts from 1 in
    falling order of variance; directions without variance are left out.  `deviation` is the exact sum
    over dimensions of (n x - S)^2, S being the distinct vectors' sums; `whitened` the coordinate;
    `explained` the component's share of all variance; `identity_error` how far the covariance of the
    distinct vectors' coordinates, measured, is from the identity at most.

    Left out are what `whole_vectors` leaves out and embeddings of another length than most have (of
    equally common lengths the longest counts).  Repeated rows each get their coordinates.
    """
    points = stored(whole_vectors(vectors), "points")
    sizes = points.groupBy(F.octet_length("x").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    points = points.where(F.octet_length("x") == sizes["size"])
    fitted = stored(points.select("x").distinct(), "distinct")
    totals = _summed(fitted, lambda x: np.append(x.sum(axis=0), len(x))[None], "<i8")[0]
    n, sums = int(totals[-1]), totals[:-1]
    mean = sums // n
    rest = (sums - n * mean) / n

    def centred(block: np.ndarray) -> np.ndarray:
        return (block - mean) - rest

    def products(block: np.ndarray) -> np.ndarray:
        y = centred(block)
        return y.T @ y

    covariance = _summed(fitted, products, "<f8") / n
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], _RESULT)
    projection = (directions / np.sqrt(values)[:, None]).T
    explained = values / np.trace(covariance)

    def whitened_products(block: np.ndarray) -> np.ndarray:
        z = centred(block) @ projection
        return np.vstack([z.T @ z, z.sum(axis=0)])

    *second, first = _summed(fitted, whitened_products, "<f8") / n
    error = float(np.abs(np.array(second) - np.outer(first, first) - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for low, block in _blocks(batch.column(1)):
                rows = len(block)
                columns = [batch.column(0).slice(low, rows).take(pa.array(np.repeat(np.arange(rows), k))),
                           pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                           pa.array(_deviations(block, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(rows), k))),
                           pa.array((centred(block) @ projection).reshape(-1)), pa.array(np.tile(explained, rows)),
                           pa.array(np.full(rows * k, error))]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _RESULT.split(", ")])

    return points.mapInArrow(run, _RESULT)


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of all embeddings of a data folder."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
