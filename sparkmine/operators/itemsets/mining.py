"""Exact frequent itemset mining by recursive prefix projection.

Items are encoded in ascending order of frequency. All itemsets that start with an item can be mined from the more
frequent items (the ``tail``) of the baskets that contain it. Items are partitioned into groups, and a basket is
replicated once to each group in which it has an item, so a large basket is copied at most once per task rather than
once per item. The task then projects it on each item in turn. If an item's tails are too large for one task (a heavy
item), its extensions are counted across the cluster instead, and its rows go through the same steps with that item as
their ``prefix``. The most frequent item has an empty tail, so it only needs to be counted.

Oversized baskets are never projected. Whenever an itemset is counted, their support is added from the item bitmaps in
``HugeBaskets``, and a task receives only the bitmaps of the items in its tails. This finds every frequent itemset that
occurs in a regular basket. The rest are frequent in the oversized baskets alone and are mined from the bitmaps.

Unlike ``pyspark.ml``'s FPGrowth, each task's input is bounded, its output is streamed in batches, and the frequent
items do not need to fit on one machine.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
)

from sparkmine.functions.reuse import with_pushdown_barrier
from sparkmine.kernels.bitmaps import (
    to_bitmap_matrix,
    frequent_sets,
    iter_item_suffixes,
)
from sparkmine.operators.itemsets.baskets import Baskets, SupportRule, absolute_support
from sparkmine.operators.itemsets.huge_baskets import HugeBaskets
from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.operators.ordering import number_rows
from sparkmine.parallelism import choose_num_partitions
from sparkmine.workspace import measure, new_scratch_path, write_table

# Approximate maximum number of item codes that a task receives for one item group.
ENTRIES_PER_TASK = 8_000_000

# One entry uses about as much task memory as this many bitmap bits.
BITS_PER_ENTRY = 256

SETS_PER_BATCH = 20_000

# Candidate group counts, as multiples of the number of cluster cores.
_GROUP_MULTIPLES = [1 << power for power in range(21)]


def frequent_itemsets(
    baskets: Baskets,
    support: int | SupportRule = SupportRule(),
    task_entries: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return the sorted ``items`` and the ``support`` of every non-empty itemset that meets the minimum support.

    Oversized baskets are encoded as bitmaps, largest first, as long as the bitmaps of all a task's items fit in it.
    With a million frequent items, the limit is 2,048. The rest are mined like regular baskets, with the same result.
    """
    threshold = absolute_support(support, baskets.count)
    # Counting rows is cheaper than counting baskets, and an item's row count is an upper bound on its support.
    candidate_items = (
        baskets.rows.groupBy("item").count().filter(col("count") >= threshold)
    )
    item_codes = materialize_lookup_table(
        number_rows(candidate_items, ["count", "item"], "code").select("item", "code")
    )
    rows, huge = baskets.rows, None
    if baskets.oversized_count:
        max_bitmap_baskets = (
            BITS_PER_ENTRY * task_entries // min(item_codes.count() + 1, task_entries)
        )
        num_bitmap_baskets = min(baskets.oversized_count, max_bitmap_baskets)
        rows, oversized = baskets.set_aside(num_bitmap_baskets)
        huge = HugeBaskets(
            lookup_join(oversized, item_codes, "item"), num_bitmap_baskets
        )
    encoded = (
        lookup_join(rows, item_codes, "item")
        .groupBy("basket_id")
        .agg(sort_array(collect_set("code")).alias("tail"))
        .select(array().cast("array<bigint>").alias("prefix"), "tail")
    )
    itemset_dfs = [
        *_grow_itemsets(encoded, huge, threshold, task_entries),
        *(huge.frequent_sets(threshold) if huge else []),
    ]
    return (
        lookup_join(
            reduce(DataFrame.union, itemset_dfs).withColumn("code", explode("codes")),
            item_codes,
            "code",
        )
        .groupBy("codes")
        .agg(
            sort_array(collect_set("item")).alias("items"),
            F.max("support").alias("support"),
        )
        .drop("codes")
    )


def _grow_itemsets(
    encoded: DataFrame, huge: HugeBaskets | None, threshold: int, task_entries: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``codes`` and ``support`` that together cover all frequent itemsets in ``encoded``."""
    spark = encoded.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    level, input_metrics = measure(
        encoded, entries=expr("sum(size(tail) / 2 * (size(tail) + 1))")
    )
    fits_one_task = (input_metrics["entries"] or 0) <= task_entries
    is_heavy = col("load") > task_entries
    while True:
        prefixes = _count_prefixes(level, huge, threshold)
        prefix_metrics = {"heavy": 0}
        if fits_one_task:
            planned = level.withColumns(
                {"groups": lit(num_cores), "heavy": F.slice("tail", 1, 0)}
            )
            partitions = num_cores
        else:
            prefixes, prefix_metrics = measure(prefixes, heavy=count_if(is_heavy))
            plan, plan_metrics = measure(
                _plan_groups(level, prefixes.filter(is_heavy), task_entries),
                sent=F.sum("sent"),
            )
            planned = lookup_join(level, materialize_lookup_table(plan), "prefix")
            partitions = choose_num_partitions(
                spark, plan_metrics["sent"] or 0, task_entries
            )
        yield prefixes.filter(col("support") >= threshold).selectExpr(
            "prefix AS codes", "support"
        )
        yield _finish_in_tasks(
            _replicate_to_groups(planned), huge, threshold, partitions
        )
        if not prefix_metrics["heavy"]:
            return
        # Write a table rather than a checkpoint, which would carry over size estimates that multiply at each level.
        pruned = _keep_frequent_extensions(
            _project_on_heavy_items(planned), huge, threshold
        )
        level = write_table(pruned, new_scratch_path(spark, "projection"))


def _plan_groups(
    level: DataFrame, heavy_prefixes: DataFrame, task_entries: int
) -> DataFrame:
    """Return, per prefix, the fewest ``groups`` that each fit a task, the entries ``sent`` and the ``heavy`` items."""
    num_cores = level.sparkSession.sparkContext.defaultParallelism
    plan = (
        level.groupBy("prefix", size("tail").alias("length"))
        .count()
        .withColumn(
            "groups",
            explode(lit([num_cores * multiple for multiple in _GROUP_MULTIPLES])),
        )
        .groupBy("prefix", "groups")
        .agg(expr("sum(count * length * least(groups, (length + 1) / 2)) AS sent"))
        .filter(
            f"sent / groups <= {task_entries} OR groups = {num_cores * _GROUP_MULTIPLES[-1]}"
        )
        .groupBy("prefix")
        .agg(F.min("groups").alias("groups"), F.min("sent").alias("sent"))
    )
    extensions = heavy_prefixes.selectExpr(
        "slice(prefix, 1, size(prefix) - 1)", "element_at(prefix, -1)"
    )
    heavy_items = (
        extensions.toDF("prefix", "code")
        .groupBy("prefix")
        .agg(collect_list("code").alias("heavy"))
    )
    return plan.join(heavy_items, "prefix", "left").withColumn(
        "heavy", coalesce("heavy", array())
    )


def _replicate_to_groups(planned: DataFrame) -> DataFrame:
    """Replicate each row to every ``group`` with a tail item to extend, slicing the tail from the first such item.

    The number of heavy items per prefix grows with the data, so a row keeps only those in both its tail and its group.
    """
    owner_sql = "if(place < size(tail) - 1 AND NOT array_contains(heavy, code), code % groups, NULL)"
    return (
        planned.withColumn(
            "heavy",
            with_pushdown_barrier(
                expr("filter(tail, code -> array_contains(heavy, code))")
            ),
        )
        .withColumn("owners", expr(f"transform(tail, (code, place) -> {owner_sql})"))
        .withColumn("group", explode_outer(array_distinct("owners")))
        .filter("group IS NOT NULL")
        .withColumn(
            "tail", expr("slice(tail, int(array_position(owners, group)), size(tail))")
        )
        .withColumn("heavy", expr("filter(heavy, code -> code % groups = group)"))
        .select("prefix", "group", "groups", "heavy", "tail")
    )


def _extend_prefixes(level: DataFrame) -> DataFrame:
    """Extend each row's prefix by each item in its tail, adding the number of remaining items as ``later``."""
    return level.selectExpr("*", "posexplode(tail) AS (place, code)").selectExpr(
        "array_append(prefix, code) AS prefix",
        "tail",
        "size(tail) - place - 1 AS later",
    )


def _project_on_heavy_items(planned: DataFrame) -> DataFrame:
    """Extend each prefix by each of its heavy items, keeping the remaining items as the ``tail``."""
    return planned.withColumn(
        "code", explode(array_intersect("heavy", "tail"))
    ).selectExpr(
        "array_append(prefix, code) AS prefix",
        "slice(tail, int(array_position(tail, code)) + 1, size(tail)) AS tail",
    )


def _count_prefixes(
    level: DataFrame, huge: HugeBaskets | None, threshold: int
) -> DataFrame:
    """Return each extended prefix's ``support`` and ``load``, the larger of its entry count and bitmap size bound."""
    support, entries = count("*"), F.sum("later")
    counts = (
        _extend_prefixes(level)
        .groupBy("prefix")
        .agg(support.alias("support"), entries.alias("entries"))
    )
    counts = counts.withColumn("rows", col("support"))
    counts = huge.add_support(counts) if huge else counts
    # The divisor is the number of regular baskets a frequent extension needs, even if it occurs in every oversized
    # basket that contains the prefix.
    bitmap_bits = expr(
        f"rows * (entries / greatest({threshold} - (support - rows), 1))"
    )
    return counts.select(
        "prefix",
        "support",
        greatest("entries", bitmap_bits / BITS_PER_ENTRY).alias("load"),
    )


def _keep_frequent_extensions(
    projected: DataFrame, huge: HugeBaskets | None, threshold: int
) -> DataFrame:
    counts = (
        projected.select("prefix", explode("tail").alias("last"))
        .groupBy("prefix", "last")
        .count()
    )
    counts = counts.selectExpr(
        "prefix AS parent",
        "last",
        "array_append(prefix, last) AS prefix",
        "count AS support",
    )
    extensions = (
        (huge.add_support(counts) if huge else counts)
        .filter(col("support") >= threshold)
        .groupBy(col("parent").alias("prefix"))
        .agg(collect_list("last").alias("extensions"))
    )
    tail = sort_array(array_intersect("tail", "extensions"))
    pruned = lookup_join(
        projected, materialize_lookup_table(extensions), "prefix"
    ).select("prefix", tail.alias("tail"))
    return pruned.filter(size("tail") > 0)


def _finish_in_tasks(
    dealt: DataFrame, huge: HugeBaskets | None, threshold: int, partitions: int
) -> DataFrame:
    words = huge.words if huge else 0

    def mine_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, baskets, extend_mask, bitmaps = _read_group(batches)
        bitmap_lookup = (
            _make_bitmap_lookup(pa.Table.from_batches(bitmaps).sort_by("code"), words)
            if words
            else None
        )
        itemsets = (
            {"codes": [*prefix, item, *codes], "support": support}
            for item, tails in iter_item_suffixes(baskets, extend_mask)
            for codes, support in frequent_sets(
                tails,
                threshold,
                bitmap_lookup and partial(bitmap_lookup, [*prefix, item]),
            )
        )
        while batch := list(islice(itemsets, SETS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)

    if huge:
        required_codes = dealt.select(
            "prefix", "group", explode(concat("prefix", "tail")).alias("code")
        ).distinct()
        dealt = dealt.unionByName(
            lookup_join(required_codes, huge.bitmaps, "code"), allowMissingColumns=True
        )
    partition_id = pmod(
        F.hash("prefix").cast("bigint") + col("group"), lit(partitions)
    ).cast("int")
    grouped = (
        dealt.withColumn("task", partition_id)
        .repartitionById(partitions, "task")
        .groupBy("task", "group", "prefix")
    )
    return grouped.applyInArrow(mine_group, "codes array<bigint>, support bigint")


def _read_group(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[int], pa.ListArray, np.ndarray, list[pa.RecordBatch]]:
    """Return a group's prefix, its tails, a mask of the tail entries to extend, and its bitmap rows.

    Only the tails are retained from each batch of baskets, downcast to the smallest integer type that fits.
    """
    prefix = []
    entries = []
    lengths = [np.zeros(1, np.int32)]
    extend_masks = []
    bitmaps = []
    for batch in batches:
        if "code" in batch.schema.names:
            bitmaps.append(
                batch.select(["code", "bitmap"]).filter(batch["code"].is_valid())
            )
            batch = batch.filter(batch["code"].is_null())
        if batch.num_rows:
            prefix, group_id, num_groups = (
                batch[name][0].as_py() for name in ("prefix", "group", "groups")
            )
            codes = batch["tail"].flatten().to_numpy()
            heavy_codes = batch["heavy"].flatten().unique().to_numpy()
            extend_masks.append(
                (codes % num_groups == group_id) & ~np.isin(codes, heavy_codes)
            )
            entries.append(codes.astype(np.min_scalar_type(-1 - codes.max(initial=0))))
            lengths.append(batch["tail"].value_lengths().to_numpy())
    tails = pa.ListArray.from_arrays(
        np.concatenate(lengths).cumsum(), np.concatenate(entries)
    )
    return prefix, tails, np.concatenate(extend_masks), bitmaps


def _make_bitmap_lookup(
    rows: pa.Table, words: int
) -> Callable[[list[int], np.ndarray], np.ndarray]:
    """Build a function that returns, per item, the bitmap of oversized baskets containing both it and a prefix.

    ``rows`` must have ``code`` and ``bitmap`` columns and be sorted by ``code``.
    """
    codes = np.append(rows["code"].to_numpy(), np.iinfo(np.int64).max)
    bitmaps = np.pad(to_bitmap_matrix(rows["bitmap"], words), ((0, 1), (0, 0)))

    def get_bitmaps(items: list[int] | np.ndarray) -> np.ndarray:
        indices = codes.searchsorted(items)
        return bitmaps[np.where(codes[indices] == items, indices, -1)]

    return lambda prefix, items: get_bitmaps(items) & np.bitwise_and.reduce(
        get_bitmaps(prefix)
    )
