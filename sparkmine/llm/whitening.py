"""PCA whitening: project embeddings onto their top principal components and scale to unit variance.

Vectors are deduplicated in a single shuffle and stored in blocks of narrow integers. Each bidiagonalization step in
``lanczos`` is one pass over the cached blocks, in which each task centers its rows, multiplies, and returns a few small
vectors. The covariance matrix is never materialized, and blocks lost with an executor are reread from storage.

Rounding error scales with the largest variance, so a single extreme outlier would mask every component but its own.
Dominant components are therefore locked (deflation): tasks project them out of the rows, and the bidiagonalization
restarts on the residual.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, replace
from decimal import Decimal
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    lit,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from sparkmine.functions.literals import typed_literal
from sparkmine.llm.frames import store
from sparkmine.llm.grid import Grid, sum_arrays_exact, filter_finite_embeddings
from sparkmine.llm.lanczos import compute_top_triplets
from sparkmine.parallelism import freeze_worker_heap
from sparkmine.workspace import cached

# Blocks are sized to fit in the CPU cache as doubles. Below the per-task minimum, task startup overhead dominates.
NUMBERS_PER_BLOCK = 1 << 15
MIN_NUMBERS_PER_TASK = 1 << 20

# Components below this fraction of the top variance in their Lanczos run are recomputed with the larger ones locked.
_RESOLUTION_THRESHOLD = 1e-4

# Rounding errors left by deflation stay below this fraction of the total variance.
_ZERO_VARIANCE_THRESHOLD = 1e-22

_MODEL_SCHEMA = (
    "grid struct<scale: bigint, dimension: int, reach: bigint>, points bigint, sums array<decimal(38, 0)>, "
    "components array<array<double>>, deviations array<double>, explained array<double>, identity_error double"
)


@dataclass(frozen=True)
class CenteringStats:
    """The ``count`` of distinct points on a ``grid`` and the exact ``sums`` of their coordinates."""

    grid: Grid
    count: int
    sums: tuple[int, ...]

    def subtract(self, points: np.ndarray) -> np.ndarray:
        """Subtract the mean from the points, integer part first so that a large offset does not lose precision."""
        integer_part, fractional_part = self._mean
        return (points - integer_part) - fractional_part

    def scaled_squared_distance(self) -> Column:
        """Return ``count ** 2`` times a row's squared distance from the mean, as an integer. Null on bigint overflow."""
        scaled = transform(
            self.grid.points(), lambda x: try_multiply(x, lit(self.count))
        )
        diffs = zip_with(
            scaled,
            typed_literal(self.sums, "array<bigint>"),
            lambda x, total: try_subtract(x, total),
        )
        return aggregate(
            diffs,
            lit(0).cast("bigint"),
            lambda total, diff: try_add(total, try_multiply(diff, diff)),
        )

    @cached_property
    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        quotient, remainder = np.array(
            [divmod(total, self.count or 1) for total in self.sums], float
        ).T
        return quotient, remainder / (self.count or 1)


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    ``components`` holds one unit vector per row, and ``deviations`` the standard deviation along each in grid units,
    in descending order. ``explained`` holds their explained variance ratios. ``identity_error`` is the largest measured
    elementwise difference between the covariance of the whitened points and the identity matrix.
    """

    centre: CenteringStats
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model losslessly to a single-row DataFrame."""
        centering_fields = (
            astuple(self.centre.grid),
            self.centre.count,
            list(map(Decimal, self.centre.sums)),
        )
        arrays = (
            values.tolist()
            for values in (self.components, self.deviations, self.explained)
        )
        return spark.createDataFrame(
            [(*centering_fields, *arrays, self.identity_error)], _MODEL_SCHEMA
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Whitening":
        """Load a model from a DataFrame produced by ``to_table``."""
        rows = table.take(2)
        if len(rows) != 1:
            raise ValueError("A whitening is a table of exactly one row")
        row = rows[0]
        centering = CenteringStats(
            Grid(*row.grid), row.points, tuple(map(int, row.sums))
        )
        components = np.reshape(row.components, (-1, centering.grid.dimension))
        return cls(
            centering,
            components,
            np.array(row.deviations),
            np.array(row.explained),
            row.identity_error,
        )


def fit_whitening(
    embeddings: DataFrame, components: int = 4, scale: int = 256
) -> Whitening:
    """Fit a whitening model on the ``embedding`` column, with values rounded down to a multiple of ``1 / scale``.

    Vectors that are null or contain a null or non-finite value are dropped, and the rest are zero-padded to the longest
    length. Points are deduplicated so that duplicates do not bias the components. Variances are population variances.

    Zero-variance directions cannot be whitened, so small inputs yield fewer components, and fewer than two distinct
    points yield none. Variance below 1e-22 of the total is treated as zero. Components with equal variance form an
    arbitrary orthonormal basis of their span. Each component's sign makes its largest-magnitude entry positive.
    """
    if components < 1:
        raise ValueError(f"Needs at least one component, not {components}")
    finite_df = filter_finite_embeddings(embeddings)
    grid = Grid.around(finite_df, scale)
    points_df = finite_df.select(grid.narrow_points().alias("point")).distinct()
    stored_df = store(
        points_df.mapInArrow(
            partial(_pack_blocks, grid), "block binary, sums array<bigint>"
        ),
        "distinct-points",
    )
    *sums, count = sum_arrays_exact(stored_df, "sums").tolist() or [0] * (
        grid.dimension + 1
    )
    centering = CenteringStats(grid, count, tuple(sums))
    if count < 2:
        return Whitening(
            centering, np.empty((0, grid.dimension)), np.empty(0), np.empty(0), 0.0
        )

    with cached(
        stored_df.select("block").coalesce(
            math.ceil(count * grid.dimension / MIN_NUMBERS_PER_TASK)
        )
    ) as blocks_df:
        matrix = _CenteredMatrix(blocks_df, centering, np.empty((0, grid.dimension)))
        total_ss = matrix.sum_of_squares()
        eigenvalues, vectors = matrix.leading(components, total_ss)
        vectors *= np.sign(
            np.take_along_axis(
                vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
            )
        )
        std_devs = np.sqrt(eigenvalues / count)
        identity_error = np.abs(
            matrix.covariance(vectors.T / std_devs) - np.eye(len(vectors))
        ).max()
    return Whitening(
        centering, vectors, std_devs, eigenvalues / total_ss, float(identity_error)
    )


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Add a ``whitened`` array column with one coordinate per principal component.

    Rows without a finite ``embedding`` are dropped, and duplicate rows are kept. The job fails if a vector exceeds the
    fitted dimension. Nothing is shuffled, so this also works on streaming DataFrames.
    """
    centering = model.centre
    projection = model.components.T / model.deviations

    @arrow_udf("array<double>")
    def project(points: pa.Array) -> pa.Array:
        coordinates = centering.subtract(centering.grid.matrix(points)) @ projection
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * projection.shape[1], coordinates.ravel()
        )

    return filter_finite_embeddings(embeddings).withColumn(
        "whitened", project(centering.grid.points())
    )


@dataclass(frozen=True)
class _CenteredMatrix:
    """The mean-centered matrix X of distinct points, with the orthonormal ``locked`` rows projected out."""

    blocks: DataFrame
    centre: CenteringStats
    locked: np.ndarray

    def leading(self, count: int, total: float) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``count`` top squared singular values (eigenvalues of X^T X) and right singular vectors.

        Needs only one Lanczos run unless there is a dominant component.
        """
        deflated = self
        residual_ss = total
        eigenvalues = np.empty(0)
        while residual_ss > _ZERO_VARIANCE_THRESHOLD * total:
            triplets = compute_top_triplets(
                deflated.products,
                self.centre.grid.dimension,
                residual_ss,
                count - len(eigenvalues),
            )
            is_accurate = triplets.squares > max(
                _RESOLUTION_THRESHOLD * triplets.squares[0],
                _ZERO_VARIANCE_THRESHOLD * total,
            )
            eigenvalues = np.append(eigenvalues, triplets.squares[is_accurate])
            deflated = replace(
                deflated,
                locked=np.vstack(
                    [
                        deflated.locked,
                        _project_out(triplets.vectors[is_accurate], deflated.locked),
                    ]
                ),
            )
            if len(eigenvalues) == count or not is_accurate.any():
                break
            residual_ss = deflated.sum_of_squares()
        return eigenvalues, deflated.locked

    def sum_of_squares(self) -> float:
        return float(self._add_up(lambda rows: np.vdot(rows, rows))[0])

    def products(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def compute_gram_products(rows: np.ndarray) -> np.ndarray:
            left_vectors = probes @ rows.T
            return np.column_stack(
                [(left_vectors * left_vectors).sum(axis=1), left_vectors @ rows]
            )

        totals = self._add_up(compute_gram_products).reshape(len(probes), -1)
        return totals[:, 0], totals[:, 1:]

    def covariance(self, projection: np.ndarray) -> np.ndarray:
        def compute_scatter_matrix(rows: np.ndarray) -> np.ndarray:
            projected = rows @ projection
            return projected.T @ projected

        return (
            self._add_up(compute_scatter_matrix).reshape(projection.shape[1], -1)
            / self.centre.count
        )

    def _add_up(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        centering = self.centre
        grid = self.centre.grid
        locked = self.locked

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_heap()
            blocks = (
                np.frombuffer(block.as_buffer(), grid.dtype)
                for batch in batches
                for block in batch["block"]
            )
            centered_blocks = (
                centering.subtract(block.reshape(-1, grid.dimension))
                for block in blocks
            )
            total = np.ravel(
                sum(
                    (block_fn(_project_out(rows, locked)) for rows in centered_blocks),
                    0.0,
                )
            )
            yield pa.record_batch({"place": np.arange(len(total)), "total": total})

        totals_df = (
            self.blocks.mapInArrow(sum_partition, "place bigint, total double")
            .groupBy("place")
            .sum("total")
        )
        return np.array([total for _, total in sorted(totals_df.collect())])


def _project_out(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return rows - (rows @ directions.T) @ directions if len(directions) else rows


def _pack_blocks(
    grid: Grid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack points into binary blocks, each with an array of its coordinate sums followed by its point count."""
    rows_per_block = math.ceil(NUMBERS_PER_BLOCK / grid.dimension)
    for batch in batches:
        blocks = np.split(
            grid.matrix(batch["point"]),
            range(rows_per_block, len(batch), rows_per_block),
        )
        sums = [
            np.append(block.sum(axis=0, dtype=np.int64), len(block)) for block in blocks
        ]
        yield pa.record_batch(
            {"block": [block.tobytes() for block in blocks], "sums": sums}
        )
