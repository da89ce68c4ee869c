"""Grid-based candidate generation for similarity joins, using tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from sparkmine.llm.frames import store
from sparkmine.operators.joins import (
    bulk_lookup_join,
    lookup_join,
    materialize_lookup_table,
)
from sparkmine.parallelism import choose_num_partitions
from sparkmine.workspace import measure

FULL_PAIRS_PER_TASK = 32


def build_tile_pairs(
    points: DataFrame, tile_size: int, max_step: int, max_total: int
) -> DataFrame:
    """Split grid cells into tiles and pair the tiles of neighboring cells.

    ``points`` is a materialized table of distinct rows with ``scope``, ``cell`` (an array of integers) and ``point``
    columns. Two cells in the same scope are neighbors if each coordinate differs by at most ``max_step`` and their L1
    distance is at most ``max_total``. All other tile pairs are pruned without being enumerated.

    Each output row has ``left`` and ``right`` arrays of about ``tile_size`` points or fewer, and a ``same_tile`` flag.
    Any two points in neighboring cells are paired in exactly one row. The output is partitioned by tile pair, so the
    work for a skewed cell is spread across many tasks.
    """
    points = points.select(struct("scope", "cell").alias("place"), "point")
    num_tiles = ceil(count("*") / tile_size)
    cell_stats = materialize_lookup_table(
        points.groupBy("place").agg(
            num_tiles.alias("parts"), (count("*") / num_tiles).alias("fill")
        )
    )
    tiles = store(
        lookup_join(points, cell_stats, "place")
        .groupBy(
            struct("place", pmod(xxhash64("point"), "parts").alias("part")).alias(
                "tile"
            )
        )
        .agg(collect_list("point").alias("points"), count("*").alias("size")),
        "tiles",
    )

    neighbor_cell = explode(
        _neighbor_cells(col("tile.place.cell"), max_step, max_total)
    )
    tile_neighbors = tiles.select("tile", "size", neighbor_cell.alias("cell"))
    pairs, metrics = measure(
        lookup_join(
            tile_neighbors.withColumn("place", struct("tile.place.scope", "cell")),
            cell_stats,
            "place",
        )
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .selectExpr(
            "tile AS left_tile",
            "struct(place, part) AS right_tile",
            "size * fill AS comparisons",
        )
        .filter("left_tile <= right_tile"),
        comparisons=F.sum("comparisons"),
    )
    num_partitions = choose_num_partitions(
        points.sparkSession,
        metrics["comparisons"] or 0,
        FULL_PAIRS_PER_TASK * tile_size**2,
    )
    join_keys = ["left_tile", "right_tile"]

    def join_tile_points(side: str) -> DataFrame:
        tile_points = tiles.select(
            col("tile").alias(f"{side}_tile"), col("points").alias(side)
        )
        joined = bulk_lookup_join(
            pairs.select(*join_keys),
            tile_points,
            [f"{side}_tile"],
            "inner",
            num_partitions,
        )
        return joined.repartition(num_partitions, *join_keys)

    pairs_with_points = join_tile_points("left").join(
        join_tile_points("right").hint("merge"), join_keys
    )
    return pairs_with_points.select(
        "left", "right", (col("left_tile") == col("right_tile")).alias("same_tile")
    )


def _neighbor_cells(cell: Column, max_step: int, max_total: int) -> Column:
    """Enumerate ``cell`` and its neighbors one coordinate at a time, tracking the remaining ``max_total`` budget."""

    def extend_prefix(prefix: Column, coordinate: Column) -> Column:
        max_offset = least(prefix["spare"], lit(max_step))
        return transform(
            sequence(-max_offset, max_offset),
            lambda offset: struct(
                array_append(prefix["cell"], coordinate + offset).alias("cell"),
                (prefix["spare"] - F.abs(offset)).alias("spare"),
            ),
        )

    initial = array(struct(array(), lit(max_total))).cast(
        "array<struct<cell: array<int>, spare: int>>"
    )
    neighbors = aggregate(
        cell,
        initial,
        lambda acc, coordinate: flatten(
            transform(acc, lambda prefix: extend_prefix(prefix, coordinate))
        ),
    )
    return neighbors["cell"]
