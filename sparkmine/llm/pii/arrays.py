"""Array expressions that scale to documents with a very large number of spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, size, transform, when


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum or maximum.

    Uses the Hillis-Steele algorithm, which doubles the offset on each pass and takes ``O(n log n)`` time. Appending
    to an array in ``aggregate`` would copy it on every step and take ``O(n ** 2)``.
    """
    offsets = F.filter(
        lit([1 << bit for bit in range(31)]), lambda offset: offset < size(values)
    )

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(
                i >= offset, combine(acc[i - offset], value)
            ).otherwise(value),
        )

    return aggregate(offsets, values, scan_step)
