"""Row numbering and ranking without shuffling a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from sparkmine.functions.literals import typed_literal
from sparkmine.operators.joins import lookup_join, materialize_lookup_table, tiled_join
from sparkmine.workspace import materialize, measure

Order = Sequence[str | Column]

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id in the upper bits.
_ROW_INDEX_BITS = 33

_FIRST_TIER_SIZE = 32


def row_index_in_partition(monotonic_id: Column) -> Column:
    """Extract a row's zero-based index within its partition from its ``monotonically_increasing_id``."""
    return monotonic_id.bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in the given order. The ordering should have no ties."""
    row_index = row_index_in_partition(col("_position"))
    return _sort_into_range_partitions(df, order_by, lit(1)).select(
        *df.columns, (col("_before") + row_index + start).alias(output_col)
    )


def number_rows_within_group(
    df: DataFrame, group_by: str | Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number the rows of each non-null group from 1 and add ``group_size``. A group may span many partitions."""
    keys = [group_by] if isinstance(group_by, str) else group_by
    numbered = number_rows(df, [*keys, *order_by], output_col)
    group_stats = numbered.groupBy(*keys).agg(
        F.min(output_col).alias("_first"), count("*").alias("group_size")
    )
    row_number = col(output_col) - col("_first") + 1
    return lookup_join(numbered, materialize_lookup_table(group_stats), keys).select(
        *df.columns, row_number.alias(output_col), "group_size"
    )


def join_top_ranked(
    requests: DataFrame, ranked: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each request to the rows of its group whose rank (``place``) is at most the request's ``depth``.

    Each group is bucketed into tiers of doubling size, and a request joins only the tiers within its depth. Its cost
    therefore scales with its own depth, regardless of the group size and the depths of other requests.
    """

    def get_tier(rank_col: str) -> Column:
        return floor(log2(col(rank_col) / _FIRST_TIER_SIZE + 1))

    request_tiers = requests.filter("depth > 0").withColumn(
        "_tier", explode(sequence(lit(0), get_tier("depth")))
    )
    joined = tiled_join(
        materialize(request_tiers),
        ranked.withColumn("_tier", get_tier("place")),
        [*on, "_tier"],
    )
    return joined.filter("place <= depth").drop("_tier", "place", "depth")


def running_total(
    df: DataFrame, order_by: Order, amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer ``amount``, including the current row."""
    window = (
        Window.partitionBy("_run")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = col("_before") + F.sum(amount).over(window)
    return _sort_into_range_partitions(df, order_by, amount).select(
        *df.columns, total.alias(output_col)
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a one-based ``rank_no``.

    Spark also applies the limit before the shuffle, so a group receives at most ``n`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def _sort_into_range_partitions(
    df: DataFrame, order_by: Order, amount: Column
) -> DataFrame:
    """Sort ``df`` into range partitions and add ``_position``, the partition id ``_run`` and the offset ``_before``.

    The offset is the sum of ``amount`` over all preceding partitions. Only one total per partition is collected.
    The sorted rows are materialized because range boundaries are sampled and would differ on recomputation.
    """
    sorted_df = (
        df.orderBy(*order_by)
        .withColumn("_position", monotonically_increasing_id())
        .withColumn("_run", shiftright("_position", _ROW_INDEX_BITS))
    )
    materialized, metrics = measure(sorted_df, last_run=F.max("_run"))
    if not metrics["last_run"]:
        return materialized.withColumn("_before", lit(0).cast("bigint"))
    totals = dict(materialized.groupBy("_run").agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (
                totals.get(partition_id) or 0
                for partition_id in range(metrics["last_run"])
            ),
            initial=0,
        )
    )
    return materialized.withColumn(
        "_before", typed_literal(offsets, "array<bigint>")[col("_run").cast("int")]
    )
