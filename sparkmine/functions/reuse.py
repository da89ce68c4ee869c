"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown. Use only as a top-level column in a ``select``.

    The optimizer pushes a filter down by inlining the expressions of the columns it references. This duplicates
    work and can grow the generated method past the JVM's compilation limit. Filters on a generator's output are
    not pushed below it.
    """
    return explode(array(value))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` or its nested lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]
