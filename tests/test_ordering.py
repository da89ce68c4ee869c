"""Tests for row numbering and ranking across partitions."""

import random
from itertools import accumulate

from pyspark.sql.functions import col, desc

from sparkmine.operators.batching import split_batches
from sparkmine.operators.ordering import (
    number_rows,
    number_rows_within_group,
    running_total,
    top_per_group,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

VALUES = random.Random(1).sample(range(-1000, 1000), 300)


def test_row_numbers_are_consecutive_across_partitions(spark, as_on_a_cluster):
    df = create_df(spark, [(value,) for value in [*VALUES, None]], "value bigint")
    assert collect_sorted_rows(number_rows(df, ["value"], "no", start=0)) == list(
        zip([None, *sorted(VALUES)], range(301))
    )


def test_number_rows_handles_empty_input(spark):
    assert (
        number_rows(create_df(spark, [], "value bigint"), ["value"], "no").collect()
        == []
    )


def test_running_total_continues_across_partitions(spark, as_on_a_cluster):
    df = create_df(spark, [(value,) for value in VALUES], "value bigint")
    totals_df = running_total(df, ["value"], col("value"), "total")
    assert collect_sorted_rows(totals_df) == list(
        zip(sorted(VALUES), accumulate(sorted(VALUES)))
    )


def test_skewed_group_is_numbered_without_window_function(spark, as_on_a_cluster):
    rows = [("hot" if value % 5 else "cold", value) for value in VALUES]
    numbered_df = number_rows_within_group(
        create_df(spark, rows, "name string, value bigint"), "name", ["value"], "no"
    )
    groups = [sorted(row for row in rows if row[0] == name) for name in ("cold", "hot")]
    assert collect_sorted_rows(numbered_df) == [
        (*row, row_number, len(group))
        for group in groups
        for row_number, row in enumerate(group, start=1)
    ]
    assert "Window" not in get_physical_plan(numbered_df)


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(1000).withColumn("group", col("id") % 2), ["group"], [desc("id")], 2
    )
    assert collect_sorted_rows(top_df) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert "2, Partial" in get_physical_plan(top_df)


def test_batches_are_contiguous_and_balanced(spark):
    batch_dfs, row_count = split_batches(spark.range(900), col("id"), 3)
    batches = [
        [value for (value,) in collect_sorted_rows(batch_df)] for batch_df in batch_dfs
    ]
    assert sum(batches, []) == list(range(row_count))
    assert all(270 <= len(batch) <= 330 for batch in batches)
