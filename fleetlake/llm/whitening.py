"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

Vectors become whole numbers first, so counts, sums and deviations are exact.  The
principal components are then found without forming a covariance matrix: each step
multiplies the centred rows by a direction and the result by the rows again, both in
one pass over the table, and makes the new directions orthogonal to all earlier ones.
The driver holds vectors as long as an embedding, and one for each step, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import run_folder
from fleetlake.sources.tables import read_table

COMPONENTS = 4
#: Entries are kept to this fraction of one.
UNIT = 256
_ROUNDING = 1e-14


class Whitening(NamedTuple):
    """Statistics of the distinct vectors, and the transformation fitted on them."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whole_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, all of them finite, with ``x``, its entries as whole 256ths.

    A vector shorter than the table's longest one counts as zero where it ends.
    """
    unusable = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = embeddings.where((F.size(column) > 0) & ~unusable)
    size = usable.agg(F.max(F.size(column))).first()[0] or 0
    x = F.transform(column, lambda c: F.floor(c.cast("double") * UNIT))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(column))
    return usable.withColumn("x", F.concat(x, missing))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), size)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of a batch as one block of bytes, with their exact sums in two halves."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column("x")
        x = _matrix(column, len(column[0]))
        narrow = np.promote_types(np.min_scalar_type(x.min()), np.min_scalar_type(-1 - abs(int(x.max()))))
        block = [x.astype(narrow).tobytes()], [np.dtype(narrow).str], [len(x)]
        halves = [(x >> 32).sum(axis=0)], [(x & 0xFFFFFFFF).sum(axis=0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[0], pa.binary()), pa.array(block[1]), pa.array(block[2], pa.int64()), *map(pa.array, halves)],
            ["rows", "kind", "n", "high", "low"],
        )


def _row_products(blocks: DataFrame, mean: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, float]:
    """Centred rows times the directions, and the transposed rows times that; also the rows' total square."""
    size, count = directions.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result, square = np.zeros((size, count)), 0.0
        for batch in batches:
            for rows, kind in zip(batch.column("rows"), batch.column("kind"), strict=True):
                centred = np.frombuffer(rows.as_buffer(), kind.as_py()).reshape(-1, size) - mean
                result += centred.T @ (centred @ directions)
                square += float(np.einsum("ij,ij->", centred, centred))
        values = np.append(result.ravel(), square)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    parts = blocks.select("rows", "kind").mapInArrow(multiply, "place long, value double")
    values = np.zeros(size * count + 1)
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        values[place] = value
    return values[:-1].reshape(size, count), float(values[-1])


def leading_components(
    products: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, count: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Right singular vectors and squared singular values of rows that are only reached by products.

    Each left vector is the rows times a known direction, so it is never stored; its
    products with the others come from those directions.  The search ends once the
    leading values stand and what is left of the total square is too small to hide
    another one as large, repeated values included.  A direction that leads nowhere
    is replaced by a fresh one.
    """
    rng = np.random.default_rng(0)
    right = np.zeros((size, 0))
    directions, images = np.zeros((size, 0)), np.zeros((size, 0))
    band = np.zeros((0, 0))
    vector, off_diagonal = _orthogonal(rng.normal(size=size), right)[0], 0.0
    while True:
        step = right.shape[1]
        direction = vector - off_diagonal * directions[:, -1] if step else vector
        (image,), total = (lambda p: (p[0].T, p[1]))(products(direction[:, None]))
        for _ in range(2):
            overlap = directions.T @ image
            direction, image = direction - directions @ overlap, image - images @ overlap
        diagonal = np.sqrt(max(float(direction @ image), 0.0))
        if diagonal <= _ROUNDING * np.sqrt(total) or not total:
            diagonal, direction, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            direction, image = direction / diagonal, image / diagonal
        right = np.column_stack([right, vector])
        directions, images = np.column_stack([directions, direction]), np.column_stack([images, image])
        band = np.pad(band, (0, 1))
        band[step, step] = diagonal
        if step:
            band[step - 1, step] = off_diagonal
        left, values, turned = np.linalg.svd(band)
        vector, off_diagonal = _orthogonal(image, right)
        rest = total - float((values**2).sum())
        standing = abs(off_diagonal * left[-1, :count]).max() <= _ROUNDING * values[0]
        if step + 1 == size or (step + 1 >= count and standing and rest < values[count - 1] ** 2):
            return right @ turned[:count].T, values[:count] ** 2, total
        if off_diagonal <= _ROUNDING * np.sqrt(total):
            vector, off_diagonal = _orthogonal(rng.normal(size=size), right)[0], 0.0


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, float]:
    """The part of a vector outside a basis, as a unit vector, and its length."""
    for _ in range(3):
        vector = vector - basis @ (basis.T @ vector)
    length = float(np.linalg.norm(vector))
    return (vector / length if length else vector), length


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector ``x`` once; None for a table without vectors.

    A component without variance, as in a table with fewer distinct vectors than
    components, has a variance of 0.
    """
    folder = run_folder(vectors.sparkSession, "whitening")
    layout = "rows binary, kind string, n long, high array<long>, low array<long>"
    vectors.select("x").distinct().mapInArrow(_packed, layout).write.parquet(folder)
    blocks = vectors.sparkSession.read.parquet(folder)
    exact = "cast(sum(cast({0} as decimal(38, 0))) as string)"
    sums = (
        blocks.select("n", F.posexplode(F.arrays_zip("high", "low")).alias("place", "half"))
        .groupBy("place").agg(F.sum("n"), F.expr(exact.format("half.high")), F.expr(exact.format("half.low")))
        .orderBy("place").collect()
    )
    if not sums:
        return None
    n, size = sums[0][1], len(sums)
    totals = [(int(high) << 32) + int(low) for _, _, high, low in sums]
    mean = np.array([total / n for total in totals])
    found, squares, total = leading_components(lambda p: _row_products(blocks, mean, p), size, min(components, size))
    squares = np.where(squares > size * np.finfo(float).eps * total, squares, 0.0)
    real = squares > 0
    scaled = found[:, real] / np.sqrt(squares[real])
    covariance = scaled.T @ _row_products(blocks, mean, scaled)[0] if real.any() else np.zeros((0, 0))
    error = float(abs(covariance - np.eye(len(covariance))).max(initial=0.0))
    return Whitening(n, totals, found, squares / n, total / n, error)


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """One row for each vector and component: its exact deviation and its whitened coordinate.

    ``deviation`` is null where it doesn't fit a long, and ``whitened`` where the component
    has no variance.
    """
    n, size, count = fitted.n, len(fitted.sums), len(fitted.variances)
    mean = np.array([total / n for total in fitted.sums])
    wrapped = np.array([total % 2**64 for total in fitted.sums], np.uint64)
    scale = np.sqrt(np.where(fitted.variances > 0, fitted.variances, np.nan))
    explained = fitted.variances / fitted.total_variance if fitted.total_variance else np.zeros(count)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            centred = x - mean
            # Whole numbers wrap around at 2**64, which leaves every sum that fits right.
            exact = x.astype(np.uint64) * np.uint64(n) - wrapped
            deviation = (exact * exact).sum(axis=1).astype(np.int64)
            fits = ((centred * n) ** 2).sum(axis=1) < 2.0**63
            rows = np.repeat(np.arange(len(x)), count)
            whitened = ((centred @ fitted.components) / scale).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), n)),
                    pa.array(deviation[rows], mask=~(fits & (deviation >= 0))[rows]),
                    pa.array(whitened, mask=np.isnan(whitened)),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(rows), fitted.identity_error)),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, "x").mapInArrow(
        project,
        f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )


def whitened_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Embeddings on their first components, decorrelated and of unit variance."""
    vectors = whole_vectors(read_table(spark, data, "embeddings").select("vec_id", "embedding"))
    fitted = fit_whitening(vectors)
    if fitted is None:
        fitted = Whitening(1, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    return whiten(vectors, fitted)
