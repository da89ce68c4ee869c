"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each record's key is scored against every shard, and the record is assigned to the shard with the highest score. Scores
are independent across shards, so adding, removing or reweighting a shard only moves records into or out of that
shard.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    log,
    regexp_extract,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from sparkmine.functions.literals import typed_literal
from sparkmine.functions.reuse import bind
from sparkmine.llm.frames import attach, hash_uniform, unique_column_name
from sparkmine.operators.joins import materialize_lookup_table


def equal_weights(num_shards: int) -> dict[int, float]:
    """Return uniform weights for ``num_shards`` shards numbered from 0."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for ``key``. Keys are distributed in proportion to ``weights``; zero-weight shards get none.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is treated as a regular key.
    Ties go to the higher shard number.
    """
    if any(not weight >= 0 for weight in weights.values()) or not any(weights.values()):
        raise ValueError(
            "Shard weights must not be negative, and at least one must be positive"
        )
    active_shards = [
        {"shard": shard, "weight": weight}
        for shard, weight in weights.items()
        if weight
    ]
    shards = typed_literal(active_shards, "array<struct<shard: int, weight: double>>")

    def score_shard(key_hash: Column, shard: Column) -> Column:
        score = log(hash_uniform(key_hash, shard["shard"])) / shard["weight"]
        return struct(score.alias("score"), shard["shard"].alias("shard"))

    scores = bind(
        xxhash64(key.cast("string")),
        lambda key_hash: transform(shards, lambda shard: score_shard(key_hash, shard)),
    )
    return array_max(scores)["shard"]


def resharding_moves(
    df: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows whose shard differs between the old and new weights, with ``old_shard`` and ``shard`` added."""
    shard_columns = {
        "old_shard": rendezvous_shard(col(key), old_weights),
        "shard": rendezvous_shard(col(key), new_weights),
    }
    return df.withColumns(shard_columns).filter("shard <> old_shard")


def write_shards(
    df: DataFrame, path: str, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by shard, and return the written rows via ``read_shards``.

    Each shard is sorted by key, nulls first, with equal keys in unspecified order. Shards are range-partitioned across
    tasks, so a skewed shard or key may hold any share of the rows. A ``manifest`` table next to the shards records the
    row count and first slot of each file. ``path`` must not already exist.
    """
    spark = df.sparkSession
    sharded = df.withColumn("shard", rendezvous_shard(col(key), weights)).drop("slot")
    salt_col = unique_column_name(sharded, "_salt")
    ordered = (
        sharded.withColumn(salt_col, spark_partition_id())
        .orderBy("shard", key, salt_col)
        .drop(salt_col)
    )
    ordered.write.partitionBy("shard").parquet(f"{path}/shards")

    written = spark.read.schema(sharded.select("shard", key).schema).parquet(
        f"{path}/shards"
    )
    file_counts = written.groupBy(
        "shard", col("_metadata.file_name").alias("file")
    ).agg(count("*").alias("rows"))
    shard_window = Window.partitionBy("shard").orderBy(
        regexp_extract("file", r"\d+", 0).cast("int"), "file"
    )
    file_counts.withColumn(
        "first_slot", F.sum("rows").over(shard_window) - col("rows")
    ).write.parquet(f"{path}/manifest")
    return read_shards(spark, path, sharded.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_shards``, with each row's ``shard`` and ``slot`` (gapless 0-based index in the shard).

    ``schema`` is only required when all shards are empty.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(f"{path}/shards")
    metadata_col = unique_column_name(df, "_origin")
    return attach(
        df.withColumn(metadata_col, df.metadataColumn("_metadata")),
        materialize_lookup_table(spark.read.parquet(f"{path}/manifest")),
        {"shard": col("shard"), "file": col(metadata_col)["file_name"]},
        lambda manifest_entry: {
            "slot": manifest_entry["first_slot"] + col(metadata_col)["row_index"]
        },
    ).drop(metadata_col)
