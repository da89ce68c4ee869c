"""Huge baskets in vertical format, with one bitmap per item, so no task has to collect all items of a basket.

An itemset's support in these baskets is the popcount of the bitwise AND of its items' bitmaps.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
)

from sparkmine.kernels.bitmaps import popcount_rows, to_bitmap_matrix
from sparkmine.operators.joins import lookup_join
from sparkmine.operators.ordering import number_rows_within_group
from sparkmine.parallelism import choose_num_partitions
from sparkmine.workspace import materialize, new_scratch_path, write_table

ITEMS_PER_RANGE = 2_048
PAIRS_PER_TASK = 50_000_000

_LEVEL_SCHEMA = "prefix array<bigint>, code bigint, bitmap array<bigint>"
_BIT_COUNT_SQL = "aggregate({}, 0L, (total, word) -> total + bit_count(word))"


class HugeBaskets:
    """Bitmap index over huge baskets.

    ``bitmaps`` has one row per item ``code``, with a ``bitmap`` of ``words`` longs marking the baskets that contain it.
    """

    def __init__(self, rows: DataFrame, count: int):
        """Build the index from ``rows`` with an item ``code`` and its basket's ``size_rank``, from 1 to ``count``."""
        self.count = count
        self.words = math.ceil(count / 64)
        self.bitmaps = materialize(
            rows.groupBy("code", expr("int((size_rank - 1) DIV 64) AS word"))
            .agg(expr("bit_or(shiftleft(1L, int((size_rank - 1) % 64))) AS bits"))
            .groupBy("code")
            .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS bits"))
            .selectExpr(
                "code",
                f"transform(sequence(0, {self.words - 1}), word -> nvl(bits[word], 0L)) AS bitmap",
            )
        )

    def add_support(self, itemsets: DataFrame) -> DataFrame:
        """Add the number of huge baskets containing each itemset to its ``support``.

        The itemsets must be distinct, with their item codes in ``prefix``.
        """
        intersection_sql = "reduce(bitmaps, get(bitmaps, 0), (a, b) -> zip_with(a, b, (x, y) -> x & y))"
        extra_support = expr(
            f"if(size(bitmaps) = size(prefix), {_BIT_COUNT_SQL.format(intersection_sql)}, 0)"
        )
        item_bitmaps = lookup_join(
            itemsets.withColumn("code", explode("prefix")), self.bitmaps, "code", "left"
        )
        itemset_bitmaps = item_bitmaps.groupBy(*itemsets.columns).agg(
            collect_list("bitmap").alias("bitmaps")
        )
        return itemset_bitmaps.withColumn(
            "support", col("support") + extra_support
        ).drop("bitmaps")

    def frequent_sets(self, threshold: int) -> Iterator[DataFrame]:
        """Yield ``codes`` and ``support`` of the itemsets frequent in these baskets alone, one DataFrame per size.

        Candidates are generated from pairs of frequent itemsets that differ only in their last item. The last items
        for each prefix are split into ranges, and a task intersects the bitmaps of two ranges at a time.
        """
        spark = self.bitmaps.sparkSession
        level = self.bitmaps.select(
            array().cast("array<bigint>").alias("prefix"), "code", "bitmap"
        )
        while threshold <= self.count:
            with_support = level.withColumn(
                "support", expr(_BIT_COUNT_SQL.format("bitmap"))
            )
            level = write_table(
                with_support.filter(col("support") >= threshold),
                new_scratch_path(spark, "huge-basket-sets"),
            )
            yield level.selectExpr("array_append(prefix, code) AS codes", "support")
            num_pairs = (
                level.groupBy("prefix")
                .count()
                .selectExpr("sum(count / 2 * (count - 1))")
                .first()[0]
            )
            if not num_pairs:
                return
            tile_keys = ["prefix", "low", "high"]
            level = (
                number_rows_within_group(level, "prefix", ["code"], "place")
                .filter("group_size > 1")
                .selectExpr("*", f"(place - 1) DIV {ITEMS_PER_RANGE} AS own")
                .selectExpr(
                    "*",
                    f"explode(sequence(0, (group_size - 1) DIV {ITEMS_PER_RANGE})) AS other",
                )
                .withColumns(
                    {"low": least("own", "other"), "high": greatest("own", "other")}
                )
                .select(*tile_keys, "own", "code", "bitmap")
                .repartition(
                    choose_num_partitions(
                        spark, num_pairs * self.words, PAIRS_PER_TASK
                    ),
                    *tile_keys,
                )
                .groupBy(*tile_keys)
                .applyInArrow(_make_intersect_fn(threshold, self.words), _LEVEL_SCHEMA)
            )


def _make_intersect_fn(threshold: int, num_words: int) -> Callable:
    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("code")
        prefix, low, high = (
            table[name][0].as_py() for name in ("prefix", "low", "high")
        )
        range_ids = table["own"].to_numpy()
        codes = table["code"].to_numpy()
        bitmaps = to_bitmap_matrix(table["bitmap"], num_words)
        for i in np.flatnonzero(range_ids == low):
            start = max(i + 1, range_ids.searchsorted(high))
            intersections = bitmaps[start:] & bitmaps[i]
            if len(
                frequent_idx := np.flatnonzero(
                    popcount_rows(intersections) >= threshold
                )
            ):
                yield pa.record_batch(
                    {
                        "prefix": [[*prefix, codes[i]]] * len(frequent_idx),
                        "code": codes[start + frequent_idx],
                        "bitmap": list(intersections[frequent_idx].view(np.int64)),
                    }
                )

    return intersect
