"""Column expressions for feature vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, sequence, size, unwrap_udt


def vector_values(vector: Column) -> Column:
    """Return the stored values of a ``pyspark.ml`` vector without densifying sparse vectors."""
    return unwrap_udt(vector)["values"]


def vector_indices(vector: Column) -> Column:
    """Return the indices of ``vector_values``. Dense vectors store no indices, so a sequence is generated."""
    return coalesce(
        unwrap_udt(vector)["indices"], sequence(lit(0), size(vector_values(vector)) - 1)
    )


def dot_product(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns, unrolled so that it stays in whole-stage codegen."""
    return expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )
