"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, repeat, spark_partition_id

from sparkmine.operators.joins import (
    broadcast_threshold,
    bulk_lookup_join,
    lookup_join,
    materialize_lookup_table,
    tiled_join,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS key"
    )
    means_df = skewed_df.groupBy("key").agg(avg("id").alias("mean"))
    plain_join_df, lookup_join_df = (
        joined_df.groupBy("key").agg(F.max(col("id") - col("mean")))
        for joined_df in (
            skewed_df.join(means_df, "key"),
            lookup_join(skewed_df, means_df, "key"),
        )
    )
    assert collect_sorted_rows(lookup_join_df) == collect_sorted_rows(plain_join_df)
    assert "skew=true" in get_physical_plan(lookup_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


@pytest.mark.parametrize("partitions", [2, 11])
def test_bulk_lookup_join_never_broadcasts_and_increases_low_partition_count(
    spark, partitions
):
    joined_df = bulk_lookup_join(
        spark.range(50),
        spark.range(40, 90).withColumn("seen", lit(1)),
        ["id"],
        "left",
        partitions,
    )
    assert collect_sorted_rows(joined_df) == [
        (row_id, 1 if row_id >= 40 else None) for row_id in range(50)
    ]
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (joined_df.rdd.getNumPartitions() == 11) == (partitions == 11)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(
            create_df(spark, [(1,)], "key int"),
            create_df(spark, [(1,)], "key bigint"),
            "key",
        )


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (10_000, False)])
def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, configure, text_length, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    lookup_df = materialize_lookup_table(
        spark.range(100).withColumn("text", repeat(lit("x"), text_length))
    )
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(lookup_join(spark.range(10**6), lookup_df, "id"))
    ) == is_broadcast


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("2048", 2048), ("10MB", 10 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_parses_size_units(spark, configure, setting, size):
    configure({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert broadcast_threshold(spark) == size


def test_tiled_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    edge_case_rows = [("cold", 1), ("cold", 1), (None, 2)]
    left_df = create_df(
        spark,
        [*edge_case_rows, ("only left", 3), *(("hot", n) for n in range(120))],
        "key string, a int",
    )
    right_df = create_df(
        spark, [*edge_case_rows, *(("hot", n) for n in range(90))], "key string, b int"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_shape=(10, 10))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
