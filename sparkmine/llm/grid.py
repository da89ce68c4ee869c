"""Quantization of embeddings to an integer grid, so that sums and distances are exact and order-independent."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    col,
    concat,
    floor,
    forall,
    greatest,
    lit,
    posexplode,
    size,
    transform,
)

# Below this bound, a task can sum 2**20 coordinates without int64 overflow, and each coordinate is exact as a double.
MAX_GRID_MAGNITUDE = 1 << 42

_SQL_TYPES = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}


def filter_finite_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is not null and has no null or non-finite component."""
    return embeddings.filter(forall("embedding", lambda value: F.abs(value) < math.inf))


@dataclass(frozen=True)
class Grid:
    """Quantizes ``x`` to ``floor(scale * x)``. Points have ``dimension`` coordinates of magnitude at most ``reach``."""

    scale: int
    dimension: int
    reach: int

    @classmethod
    def around(cls, finite_df: DataFrame, scale: int, multiple_of: int = 1) -> "Grid":
        """Fit the smallest grid that covers all vectors and whose dimension is a positive multiple of ``multiple_of``."""
        magnitude = greatest(array_max("embedding"), -array_min("embedding")).cast(
            "double"
        )
        max_length, max_magnitude = finite_df.agg(
            F.max(size("embedding")), F.max(magnitude)
        ).first()
        if scale < 1 or scale * (max_magnitude or 0) >= MAX_GRID_MAGNITUDE:
            raise ValueError(
                f"A component of size {max_magnitude} does not fit a grid of scale {scale}"
            )
        return cls(
            scale,
            multiple_of * math.ceil((max_length or 1) / multiple_of),
            math.ceil(scale * (max_magnitude or 0)) + 1,
        )

    @property
    def dtype(self) -> np.dtype:
        """The narrowest integer type that holds every coordinate."""
        return np.min_scalar_type(-self.reach)

    def points(self) -> Column:
        """Quantize the ``embedding`` column, zero-padding short vectors to ``dimension``."""
        coordinates = transform(
            "embedding", lambda value: floor(value.cast("double") * self.scale)
        )
        return concat(
            coordinates,
            array_repeat(lit(0).cast("bigint"), self.dimension - size("embedding")),
        )

    def narrow_points(self) -> Column:
        """Downcast ``points`` to the narrowest integer type. Only safe for the vectors the grid was fitted on."""
        return self.points().cast(f"array<{_SQL_TYPES[self.dtype.itemsize]}>")

    def matrix(self, points: pa.ListArray) -> np.ndarray:
        """Convert an Arrow column of points to a matrix with one row per point, for use within a task."""
        coordinates = points.flatten().to_numpy()
        if len(coordinates) != len(points) * self.dimension:
            raise ValueError(
                f"A vector has more than the {self.dimension} components that were fitted"
            )
        return coordinates.reshape(-1, self.dimension)


def serialize_rows(rows: np.ndarray) -> pa.Array:
    """Serialize each row to a binary value, which Spark transfers several times faster than a numeric array."""
    binary_type = pa.binary(rows.itemsize * math.prod(rows.shape[1:]))
    return pa.Array.from_buffers(
        binary_type, len(rows), [None, pa.py_buffer(rows.tobytes())]
    ).cast(pa.binary())


def deserialize_rows(values: pa.Array, dtype: np.dtype, *shape: int) -> np.ndarray:
    """Deserialize the output of ``serialize_rows`` into a read-only array with rows of the given ``shape``."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return np.frombuffer(data[offsets[0] : offsets[-1]], dtype).reshape(
        len(values), *shape
    )


def sum_arrays_exact(partial_sums: DataFrame, column: str) -> np.ndarray:
    """Sum a column of equal-length integer arrays element-wise, returning an array of Python integers."""
    terms = partial_sums.select(posexplode(column).alias("place", "term"))
    totals = (
        terms.groupBy("place").agg(F.sum(col("term").cast("decimal(38, 0)"))).collect()
    )
    return np.array([int(total) for _, total in sorted(totals)], object)
