"""Mergeable quantile sketches stored as DataFrames.

A sketch counts values in buckets of equal relative width (DDSketch; Masson, Rim and Lee, VLDB 2019). Merging sums the
counts, so the result is independent of input order and a recomputed task cannot change a threshold.
A sketch has about 115 rows per order of magnitude that its values span, regardless of the number of values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, log, rint, when

RELATIVE_ERROR = 0.01


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch of the non-negative ``value`` per key, with a ``level`` and ``count`` row for each bucket."""
    log_bucket_width = 2 * math.log1p(RELATIVE_ERROR)
    level = when(
        value > 0, exp(rint(log(value) / log_bucket_width) * log_bucket_width)
    ).otherwise(0.0)
    return df.filter(value.isNotNull()).groupBy(*keys, level.alias("level")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example to combine batches or roll subgroups up to a parent group."""
    return sketches.groupBy(*keys, "level").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch with its total ``count`` and a named quantile column per entry in ``probabilities``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("level")) / F.sum("count").over(window)
    quantile_cols = [
        F.min(when(col("reached") >= p, col("level"))).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )


def compact_sketches(sketches: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Resample each sketch to exactly ``size`` values at evenly spaced quantiles."""
    window = Window.partitionBy(*keys)
    cumulative = F.sum("count").over(window.orderBy("level"))
    total = F.sum("count").over(window)
    end_rank, start_rank = (
        floor(size * count / total + 0.5)
        for count in (cumulative, cumulative - col("count"))
    )
    return sketches.select(
        *keys, "level", (end_rank - start_rank).alias("count")
    ).filter("count > 0")
