"""Product quantization of embeddings into compact codes, trained with Drake and Hamerly's adaptive distance bounds.

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest centroid in its
subspace's codebook. The codebooks are trained with Lloyd's algorithm on all vectors, using integer arithmetic so that
the result does not depend on the partitioning.

Each iteration is a single pass that does not shuffle vectors. It reads the checkpointed points and their candidate
lists (``Shortlists``), computes distances only where the bounds do not determine the nearest centroid, and writes the
next checkpoint. Each task also emits one row of partial sums, used to update the centroids. Losing an executor
therefore only reruns its tasks from the current iteration.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    flatten,
    lit,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import StructField, StructType

from sparkmine.functions.literals import typed_literal
from sparkmine.llm.frames import (
    IterationCheckpoint,
    with_derived_columns,
    fields,
    unique_column_name,
)
from sparkmine.llm.grid import (
    Grid,
    sum_arrays_exact,
    filter_finite_embeddings,
    serialize_rows,
    deserialize_rows,
)
from sparkmine.llm.shortlists import Shortlists, ceil_sqrt, squared_norms
from sparkmine.parallelism import freeze_worker_heap, share

# Candidate lists grow while more than this fraction of subvectors exceed the outer bound and need a full search.
_MAX_SEARCH_FRACTION = 0.25

# After the passthrough columns, a row holds either a point and its candidate lists, or one task's partial sums.
_STATE_SCHEMA = "point binary, entries binary, bounds binary, tally array<bigint>"
_ENCODED_SCHEMA = "code binary, error bigint"
_CODEBOOK_SCHEMA = "part int, entry int, coordinates array<bigint>, scale int"


@dataclass(frozen=True)
class QuantizationSettings:
    """Subvector count (``parts``), codebook size (``entries``), max iterations (``rounds``) and grid ``scale``."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4_096

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256 or self.rounds < 0:
            raise ValueError(
                "Needs at least one part, 1 to 256 entries, and no negative number of rounds"
            )


@dataclass(frozen=True)
class Codebooks:
    """Trained codebooks. ``entries[part, entry]`` is a subvector centroid in ``grid`` coordinates."""

    grid: Grid
    entries: np.ndarray

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each coordinate's grid cell."""
        codebooks = typed_literal(
            ((self.entries + 0.5) / self.grid.scale).tolist(),
            "array<array<array<double>>>",
        )

        def lookup_centroid(codebook: Column, subspace: Column) -> Column:
            return codebook[
                conv(F.hex(substring(code, subspace + 1, lit(1))), 16, 10).cast("int")
            ]

        return flatten(transform(codebooks, lookup_centroid))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``part`` and ``entry``, with its ``coordinates`` and the ``scale`` to divide them by."""
        indices = np.ndindex(self.entries.shape[:2])
        rows = [
            (*index, self.entries[index].tolist(), self.grid.scale) for index in indices
        ]
        return spark.createDataFrame(rows, _CODEBOOK_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        """Load codebooks from a DataFrame produced by ``to_table``."""
        rows = sorted(table.select("part", "entry", "coordinates", "scale").collect())
        shape = (rows[-1].part + 1, rows[-1].entry + 1) if rows else (1, 1)
        if [row[:2] for row in rows] != list(np.ndindex(shape)):
            raise ValueError(
                "Codebooks need at least one entry, and each entry of each part exactly once"
            )
        centroids = np.array([row.coordinates for row in rows], np.int64).reshape(
            *shape, -1
        )
        return cls(
            _largest_safe_grid(rows[0].scale, len(centroids) * centroids.shape[2]),
            centroids,
        )


@dataclass(frozen=True)
class CompressionResult:
    """The encoded vectors (``codes``) and the ``codebooks`` used to encode them.

    ``passed`` holds one histogram per iteration: the number of subvectors that exceeded 0, 1, ... lower bounds,
    followed by the number that exceeded the outer bound.
    """

    codes: DataFrame
    codebooks: Codebooks
    passed: list[list[int]]


def compress_vectors(
    embeddings: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> CompressionResult:
    """Train codebooks and replace each ``embedding`` with its ``code`` and squared quantization ``error``.

    Codes use one byte per subvector, and errors are in grid units. Rows whose vector is null or has a null or
    non-finite component are dropped. The rest are zero-padded to the longest vector's length, rounded up to a multiple
    of ``parts``. Duplicate rows are not removed. Raises ``ValueError`` if components are so large that an error might
    not fit in 62 bits.

    Codebooks are initialized from the rows with the smallest ``vec_id`` (nulls last, ties broken by point), and have
    fewer centroids than requested only if there are too few rows. Distance ties go to the lowest centroid index. Each
    centroid is updated to the floored mean of its assigned subvectors, or left unchanged if it has none.

    All other columns are passed through every iteration, so select only those you need.
    """
    spark = embeddings.sparkSession
    finite_df = filter_finite_embeddings(embeddings)
    grid = Grid.around(finite_df, settings.scale, settings.parts)
    if grid.reach > _largest_safe_grid(grid.scale, grid.dimension).reach:
        raise ValueError(
            f"Coordinates of up to {grid.reach} are too large for exact distances; choose a lower scale"
        )
    passthrough_cols = finite_df.drop("embedding", "code", "error").columns
    row_struct = struct(
        *(col("`" + name.replace("`", "``") + "`") for name in passthrough_cols)
    )
    state_df = finite_df.select(
        row_struct.alias("row"), grid.narrow_points().alias("point")
    )
    row_field = StructField("row", state_df.schema["row"].dataType)

    def run_pass(partition_fn: Callable, step: _Step, schema_ddl: str) -> DataFrame:
        schema = StructType([row_field, *StructType.fromDDL(schema_ddl)])
        return checkpoint.replace(
            state_df.mapInArrow(partial(partition_fn, share(spark, step)), schema)
        )

    seeds = (
        state_df.orderBy(asc_nulls_last("row.vec_id"), "point")
        .limit(settings.entries)
        .select("point")
        .collect()
    )
    centroids = np.array(seeds, np.int64).reshape(
        len(seeds), settings.parts, grid.dimension // settings.parts
    )
    step, checkpoint, history = (
        _Step.first(grid, centroids.swapaxes(0, 1)),
        IterationCheckpoint("vector-codes"),
        [],
    )
    for _ in range(settings.rounds if seeds else 0):
        checkpoint_df = run_pass(_train_partition, step, _STATE_SCHEMA)
        step, bound_counts = step.following(sum_arrays_exact(checkpoint_df, "tally"))
        state_df = checkpoint_df.filter("point IS NOT NULL").drop("tally")
        history.append(bound_counts)
        if not step.shifts.any():
            break
    temp_col = unique_column_name(finite_df)
    codes_df = (
        run_pass(_encode_partition, step, _ENCODED_SCHEMA)
        .withColumnRenamed("row", temp_col)
        .select(f"{temp_col}.*", "code", "error")
    )
    return CompressionResult(codes_df, Codebooks(grid, step.books), history)


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace each row's ``embedding`` with its ``code`` and ``error``, using pretrained codebooks.

    Invalid rows and ties are handled as in ``compress_vectors``, so both produce the same code for a given vector. The
    job fails if a vector exceeds the training dimension or its values are too large to compute the error exactly.
    Nothing is shuffled or persisted, so this also works on streaming DataFrames.
    """
    if not codebooks.entries.size:
        raise ValueError("Codebooks that were trained on no vectors cannot encode any")
    grid = _largest_safe_grid(codebooks.grid.scale, codebooks.grid.dimension)
    shared = share(embeddings.sparkSession, _Step.first(grid, codebooks.entries))

    @arrow_udf(_ENCODED_SCHEMA)
    def encode_points(points: pa.Array) -> pa.Array:
        step: _Step = shared.value
        if (
            np.abs(step.grid.matrix(points), dtype=float).max(initial=0)
            > step.grid.reach
        ):
            raise ValueError(
                "A component is too large for exact distances at the scale of these codebooks"
            )
        return pa.record_batch(
            step.encode(pa.record_batch({"point": points}))
        ).to_struct_array()

    return with_derived_columns(
        filter_finite_embeddings(embeddings),
        encode_points(grid.points()),
        fields("code", "error"),
    ).drop("embedding")


def _largest_safe_grid(scale: int, dimension: int) -> Grid:
    """Return the largest grid on which every squared distance fits in 62 bits."""
    return Grid(scale, dimension, math.isqrt(((1 << 62) - 1) // dimension) // 2)


@dataclass(frozen=True)
class _Step:
    """Broadcast state for one pass: the codebooks, the latest centroid ``shifts`` and the candidate list ``length``."""

    grid: Grid
    books: np.ndarray
    shifts: np.ndarray
    length: int

    @classmethod
    def first(cls, grid: Grid, codebooks: np.ndarray) -> "_Step":
        return cls(
            grid,
            codebooks,
            np.zeros(codebooks.shape[:2], np.int64),
            codebooks.shape[1] // 4,
        )

    @property
    def far(self) -> int:
        return math.isqrt(self.books.shape[2] * (2 * self.grid.reach) ** 2) + 1

    def following(self, stats: np.ndarray) -> tuple["_Step", list[int]]:
        """Update the centroids and return the next step, along with this step's histogram of exceeded bounds."""
        bound_counts = stats[: self.length + 2].tolist()
        totals = stats[self.length + 2 :].reshape(*self.shifts.shape, -1)
        sums, counts = totals[..., :-1], totals[..., -1:]
        codebooks = np.where(
            counts > 0, sums // np.maximum(counts, 1), self.books
        ).astype(np.int64)
        return (
            _Step(
                self.grid,
                codebooks,
                ceil_sqrt(squared_norms(codebooks - self.books)),
                self._adapted(bound_counts),
            ),
            bound_counts,
        )

    def _adapted(self, bound_counts: list[int]) -> int:
        """Return the next candidate list length, between one eighth and one half of the codebook size.

        Each list slot costs about one distance computation per subvector, so a slot is dropped once it saves less than
        that in full searches.
        """
        codebook_size = self.books.shape[1]
        length = self.length
        if not self.shifts.any():
            return length
        if bound_counts[-1] > _MAX_SEARCH_FRACTION * sum(bound_counts):
            return min(length + math.ceil(codebook_size / 16), codebook_size // 2)
        while length > codebook_size // 8 and sum(
            bound_counts[length:-1]
        ) * codebook_size < sum(bound_counts):
            length -= 1
        return length

    def assign(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, list[Shortlists], np.ndarray]:
        """Assign each subvector in a batch to its nearest centroid.

        Returns the points indexed by row and subspace, the updated candidate lists for each subspace, and the histogram
        of exceeded bounds.
        """
        num_subspaces, codebook_size, subspace_dim = self.books.shape
        if "bounds" in batch.schema.names:
            points = deserialize_rows(
                batch["point"], self.grid.dtype, num_subspaces, subspace_dim
            )
            candidates = deserialize_rows(
                batch["entries"], np.uint8, num_subspaces, -1
            ).astype(np.int64)
            bounds = deserialize_rows(
                batch["bounds"], np.min_scalar_type(self.far), num_subspaces, -1
            ).astype(np.int64)
            shortlists = [
                Shortlists(candidates[:, subspace], bounds[:, subspace], self.far)
                for subspace in range(num_subspaces)
            ]
        else:
            points = self.grid.matrix(batch["point"]).reshape(
                -1, num_subspaces, subspace_dim
            )
            shortlists = [
                Shortlists.unknown(len(points), self.length, self.far)
                for _ in range(num_subspaces)
            ]
        bound_counts = np.zeros(self.length + 2, np.int64)
        for subspace, shortlist in enumerate(shortlists):
            shortlist.resize(self.length, codebook_size)
            shortlist.loosen(self.shifts[subspace])
            bound_counts += shortlist.settle(points[:, subspace], self.books[subspace])
        return points, shortlists, bound_counts

    def encode(self, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        """Return the ``code`` and squared quantization ``error`` of each point in a batch."""
        points, shortlists, _ = self.assign(batch)
        codes = np.column_stack([shortlist.entries[:, 0] for shortlist in shortlists])
        errors = squared_norms(
            points - self.books[np.arange(len(shortlists)), codes]
        ).sum(axis=1)
        return {
            "code": serialize_rows(codes.astype(np.uint8)),
            "error": pa.array(errors),
        }


def _train_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    freeze_worker_heap()
    step: _Step = shared.value
    num_subspaces, codebook_size, subspace_dim = step.books.shape
    totals, bound_counts, state = (
        np.zeros((num_subspaces, codebook_size, subspace_dim + 1), np.int64),
        0,
        None,
    )
    for batch in batches:
        points, shortlists, batch_bound_counts = step.assign(batch)
        bound_counts += batch_bound_counts
        for subspace, shortlist in enumerate(shortlists):
            np.add.at(
                totals[subspace],
                shortlist.entries[:, 0],
                np.insert(
                    points[:, subspace].astype(np.int64), subspace_dim, 1, axis=1
                ),
            )
        state = {
            "row": batch["row"],
            "point": serialize_rows(points),
            "entries": serialize_rows(
                np.stack(
                    [shortlist.entries for shortlist in shortlists], axis=1
                ).astype(np.uint8)
            ),
            "bounds": serialize_rows(
                np.stack([shortlist.bounds for shortlist in shortlists], axis=1).astype(
                    np.min_scalar_type(step.far)
                )
            ),
        }
        yield pa.record_batch(
            state | {"tally": pa.nulls(len(batch), pa.list_(pa.int64()))}
        )
    if state:
        null_columns = {
            name: pa.nulls(1, column.type) for name, column in state.items()
        }
        yield pa.record_batch(
            null_columns | {"tally": [np.append(bound_counts, totals)]}
        )


def _encode_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"row": batch["row"]} | shared.value.encode(batch))
