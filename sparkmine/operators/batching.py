"""Split a history table into consecutive batches for backfills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx, timestamp_diff

QUANTILE_ACCURACY = 100


def timestamp_sort_key(column: str) -> Column:
    """Convert a timestamp column to a numeric sort key for ``split_batches``, independent of the session time zone."""
    return timestamp_diff(
        "MILLISECOND", lit("1970-01-01").cast("timestamp_ntz"), col(column)
    )


def split_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> tuple[list[DataFrame], int]:
    """Split ``df`` into roughly equal ranges of a numeric, non-null ``sort_key``. Return the batches and row count."""
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    upper_bounds, row_count = df.agg(
        percentile_approx(sort_key, quantiles, QUANTILE_ACCURACY), count("*")
    ).first()
    boundaries = (upper_bounds or [0] * num_batches)[:-1]
    lower_filters = [lit(True), *(sort_key > boundary for boundary in boundaries)]
    upper_filters = [*(sort_key <= boundary for boundary in boundaries), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ], row_count
