"""Joins that stay balanced when the join keys are skewed."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, col, expr, pmod, xxhash64
from pyspark.sql.types import ArrayType, NumericType, StructField

from sparkmine.parallelism import choose_num_partitions
from sparkmine.workspace import measure

# Approximate number of left and right rows in one tile of a ``tiled_join``.
TILE_SHAPE = (1_000, 1_000)
TILES_PER_TASK = 4

# Used when the session sets no threshold. Higher than Spark's default, which is meant for compressed file sizes.
DEFAULT_BROADCAST_THRESHOLD = "64m"

_BAND_COLUMNS = ("_left_band", "_right_band")
_BYTE_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if the join reads both sides directly from a shuffle
    and nothing downstream relies on its partitioning. Neither holds next to an aggregation on the same key.
    Adding the key's hash to the join keys gives the join its own partitioning, so the split always applies. As the
    leading key, the hash also lets a sort-merge join sort its rows without comparing long ids.
    """
    df, lookup_df, join_keys = _with_key_hash(df, lookup_df, on)
    return df.join(lookup_df, join_keys, how).drop("_key_hash")


def bulk_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Run a ``lookup_join`` between two tables that are far larger than the inputs they were expanded from.

    Spark's size estimates and the session's shuffle partition count are both based on those inputs, so this forces a
    sort-merge join and repartitions to ``num_partitions`` if the session has fewer.
    """
    df, lookup_df, join_keys = _with_key_hash(df, lookup_df, on)
    if num_partitions > _shuffle_partitions(df.sparkSession):
        df = df.repartition(num_partitions, *join_keys)
        lookup_df = lookup_df.repartition(num_partitions, *join_keys)
    return df.join(lookup_df.hint("merge"), join_keys, how).drop("_key_hash")


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for use in ``lookup_join``, broadcasting it only if its measured size is small enough."""
    materialized, metrics = measure(df, bytes=total_bytes(df))
    return broadcast_if_small(materialized, metrics["bytes"])


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large ``df`` to the rows matching ``keys_df`` ahead of a join, using a broadcast semi join.

    A small batch then costs a table scan instead of a shuffle. If ``keys_df`` is too large to broadcast, ``df`` is
    returned unchanged.
    """
    keys_df, metrics = measure(keys_df, bytes=total_bytes(keys_df))
    can_broadcast = metrics["bytes"] <= broadcast_threshold(df.sparkSession)
    return df.join(broadcast(keys_df), keys_df.columns, "semi") if can_broadcast else df


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df``, for ``broadcast_if_small``."""
    return expr(
        f"coalesce(sum(8L + {' + '.join(map(_value_bytes_sql, df.schema))}), 0)"
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``size_bytes`` is within the session's broadcast threshold.

    A larger table gets a sort-merge join hint, so that Spark cannot broadcast it based on a low size estimate.
    """
    return df.hint(
        "broadcast" if size_bytes <= broadcast_threshold(df.sparkSession) else "merge"
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    setting = (
        spark.conf.get(
            "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_THRESHOLD
        )
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * _BYTE_UNITS[unit]


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_shape: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Run a many-to-many inner join, salting keys that have many rows on both sides.

    Such keys have a small input but a very large output, so AQE does not detect the skew.
    """
    left, right, tile_keys = partition_into_tiles(left, right, on, tile_shape)
    return left.join(right.hint("merge"), tile_keys).drop(*_BAND_COLUMNS)


def partition_into_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_shape: tuple[int, int]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each key's rows into bands sized by ``tile_shape``, and pair every left band with every right band.

    Returns both sides, partitioned by tile, and the tile key columns. A left and a right row with the same key share
    exactly one tile. Keys that fit into one band are not replicated. A row's band is a hash of all its columns, so a
    side with floating-point sums must be materialized, or a recomputed row could change its band.
    """
    left_band_counts, right_band_counts = (
        side.groupBy(*on).agg(expr(f"count(*) / {band_size} AS {band}"))
        for side, band_size, band in zip((left, right), tile_shape, _BAND_COLUMNS)
    )
    grid = left_band_counts.join(right_band_counts, list(on))
    grid, metrics = measure(
        grid,
        bytes=total_bytes(grid),
        full_tiles=expr(f"sum({' * '.join(_BAND_COLUMNS)})"),
    )
    grid = broadcast_if_small(
        grid.withColumns({band: ceil(band) for band in _BAND_COLUMNS}), metrics["bytes"]
    )
    num_partitions = choose_num_partitions(
        left.sparkSession, metrics["full_tiles"] or 0, TILES_PER_TASK
    )
    tile_keys = [*on, *_BAND_COLUMNS]

    def assign_tiles(side: DataFrame, own_band: str, other_band: str) -> DataFrame:
        return (
            lookup_join(side, grid, on)
            .withColumn(own_band, pmod(xxhash64(*side.columns), col(own_band)))
            .withColumn(other_band, expr(f"explode(sequence(0, {other_band} - 1))"))
            .repartition(num_partitions, *tile_keys)
        )

    return (
        assign_tiles(left, *_BAND_COLUMNS),
        assign_tiles(right, *reversed(_BAND_COLUMNS)),
        tile_keys,
    )


def _with_key_hash(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in join_keys):
        raise TypeError(f"The keys {join_keys} must have the same types on both sides")
    select_exprs = ("*", f"xxhash64({', '.join(join_keys)}) AS _key_hash")
    return (
        left.selectExpr(*select_exprs),
        right.selectExpr(*select_exprs),
        ["_key_hash", *join_keys],
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _value_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "8"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size(`{field.name}`), 0)"
    return f"16 + coalesce(octet_length(string(`{field.name}`)), 0)"
