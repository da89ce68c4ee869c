"""Helpers for materializing intermediate tables and joining results back to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from sparkmine.operators.joins import broadcast_threshold
from sparkmine.workspace import materialize, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size of one Bloom filter row: a 64-bit word and its index.
_FILTER_ROW_BYTES = 24


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and read it back, which allows column pruning downstream."""
    return materialize_at(df, new_scratch_path(df.sparkSession, label))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and read it back.

    Eager shuffle file cleanup is enabled for the write. The files would otherwise occupy executor disk during later
    steps, until garbage collection happens to free them.
    """
    spark = df.sparkSession
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(df.schema).parquet(path)


class IterationCheckpoint:
    """Checkpoints the state of an iterative job, keeping only the latest version on disk."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._own_path: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new directory, then delete the previous checkpoint."""
        spark = df.sparkSession
        path = new_scratch_path(spark, self._label)
        checkpoint_df = materialize_at(df, path)
        if self._own_path:
            previous_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                self._own_path
            )
            previous_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                previous_path, True
            )
        self._own_path = path
        return checkpoint_df


def unique_column_name(df: DataFrame, prefix: str = "_value") -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while prefix in existing_names:
        prefix += "_"
    return prefix


def with_derived_columns(
    df: DataFrame, value: Column, columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate an expensive ``value`` once per row and add the ``columns`` derived from it."""
    temp_col = unique_column_name(df)
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(columns(col(temp_col))))
        .drop(temp_col)
    )


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add ``columns`` derived from the matched row, passed as a struct (null if unmatched).

    ``on`` maps the join keys of ``lookup_df`` to expressions of the same types over ``df``. The join is null-safe, and
    column names from the two sides cannot collide. As in ``lookup_join``, Spark can split any skewed key.
    """
    temp_col = unique_column_name(df)
    left_keys = list(on.values())
    right_keys = [col(temp_col)[key] for key in on]
    join_condition = [
        xxhash64(*left_keys) == xxhash64(*right_keys),
        *(a.eqNullSafe(b) for a, b in zip(left_keys, right_keys)),
    ]
    joined = df.join(
        lookup_df.select(F.struct("*").alias(temp_col)), join_condition, "left"
    )
    return joined.withColumns(dict(columns(col(temp_col)))).drop(temp_col)


def split_by_key_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` is definitely not in ``keys`` and possible matches.

    A subsequent join only has to shuffle the possible matches. The split uses a single-hash Bloom filter whose size is
    capped at the broadcast threshold. More keys only raise the false positive rate, at worst until every row matches.
    """
    num_words = max(1, broadcast_threshold(df.sparkSession) // _FILTER_ROW_BYTES)

    def word_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 6), lit(num_words))

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            xxhash64(value).bitwiseAND(63).cast("int"),
        )

    bloom_filter = materialize(
        keys.groupBy(word_index(keys[0]).alias("address")).agg(
            bit_or(bit_mask(keys[0])).alias("bits")
        )
    )
    flag_col = unique_column_name(df, "_marked")
    flagged = attach(
        df,
        broadcast(bloom_filter),
        {"address": word_index(key)},
        lambda match: {flag_col: match["bits"].bitwiseAND(bit_mask(key))},
    )
    return flagged.filter(zeroifnull(flag_col) == 0).drop(flag_col), flagged.filter(
        col(flag_col) != 0
    ).drop(flag_col)


def fields(*names: str) -> Callable[[Column], dict[str, Column]]:
    """Return a ``columns`` callback that selects the named struct fields unchanged."""
    return lambda struct: {name: struct[name] for name in names}


def hash_uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)
