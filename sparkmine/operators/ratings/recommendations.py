"""Top-N business recommendations per user, computed without a full user-business cross join.

A score is bounded by the product of the two vectors' norms. Businesses are sorted by descending norm and split into
buckets (slabs), each twice the size of the previous one, and all users are scored against the first slab. Those scores
give each user a minimum norm that a business needs to enter their top N, so slabs with no such vector are pruned. The
result is exact (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    log2,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from sparkmine.functions.literals import typed_literal
from sparkmine.functions.vectors import dot_product
from sparkmine.kernels.factors import as_matrix, top_n_dot_products
from sparkmine.operators.joins import (
    partition_into_tiles,
    lookup_join,
    materialize_lookup_table,
    prefilter_by_keys,
)
from sparkmine.operators.ordering import number_rows, top_per_group
from sparkmine.operators.ratings.als import AlsModel
from sparkmine.operators.ratings.matrix import BUSINESS, USER
from sparkmine.workspace import materialize, measure

SLAB_SIZE = 2_048

# Approximate number of users, and of businesses, per tile, as a multiple of the first slab's size.
TILE_SIDE = 8

# Allows for floating-point error in the norms, so that a borderline slab is never pruned.
NORM_TOLERANCE = 1e-9


def top_recommendations(
    model: AlsModel,
    rated_pairs: DataFrame,
    n: int = 10,
    slab_size: int = SLAB_SIZE,
    for_users: DataFrame | None = None,
) -> DataFrame:
    """Return ``user_id``, ``rank_no``, ``business_id`` and ``score`` for each user's top ``n`` businesses.

    Excludes ``rated_pairs``. Covers every user in the model, or only those in ``for_users`` if it is given.
    """
    users = (
        _vectors_with_norms(model, USER)
        if for_users is None
        else lookup_join(_vectors_with_norms(model, USER), for_users, "user_id", "semi")
    )
    businesses = number_rows(
        _vectors_with_norms(model, BUSINESS),
        [desc("length"), "business_id"],
        "place",
        start=0,
    )
    businesses = businesses.withColumn(
        "slab", floor(log2(col("place") / slab_size + 1))
    )

    def score_slabs(
        user_slabs: DataFrame, user_ratings: DataFrame, first_slab: int, last_slab: int
    ) -> DataFrame:
        slab_businesses = businesses.filter(col("slab").between(first_slab, last_slab))
        rated_positions = lookup_join(
            user_ratings,
            materialize_lookup_table(
                slab_businesses.select("business_id", "slab", "place")
            ),
            "business_id",
        )
        rated_per_slab = rated_positions.groupBy("user_id", "slab").agg(
            collect_list("place").alias("rated")
        )
        user_slabs = materialize(
            user_slabs.drop("length").join(rated_per_slab, ["user_id", "slab"], "left")
        )
        return _score_tiles(
            user_slabs,
            slab_businesses.drop("length"),
            model.rank,
            n,
            TILE_SIDE * slab_size,
        )

    first_slab_scores = materialize(
        score_slabs(
            users.selectExpr("*", "double(NULL) AS bar", "0L AS slab"),
            rated_pairs,
            0,
            0,
        )
    )
    thresholds = first_slab_scores.groupBy("user_id").agg(
        when(count("*") == n, F.min("score")).alias("bar")
    )
    num_slabs = _count_candidate_slabs(
        businesses, try_divide("bar", "length") - NORM_TOLERANCE
    )
    pending_users = (
        users.join(thresholds, "user_id", "left")
        .withColumn("slabs", num_slabs)
        .filter("slabs > 1")
    )
    pending_users, metrics = measure(pending_users, slabs=F.max("slabs"))
    user_slabs = pending_users.selectExpr(
        *users.columns, "bar", "explode(sequence(1L, slabs - 1)) AS slab"
    )
    remaining_scores = score_slabs(
        user_slabs,
        prefilter_by_keys(rated_pairs, pending_users.select("user_id")),
        1,
        (metrics["slabs"] or 0) - 1,
    )
    candidates = first_slab_scores.unionByName(remaining_scores)
    top_n = top_per_group(candidates, ["user_id"], [desc("score"), "business_id"], n)
    return top_n.select("user_id", "rank_no", "business_id", "score")


def _vectors_with_norms(model: AlsModel, kind: str) -> DataFrame:
    vectors = model.profiles.of(kind).select(
        f"{kind}_id", col(f"{kind}_features").alias("features")
    )
    return vectors.withColumn(
        "length", sqrt(dot_product("features", "features", model.rank))
    )


def _count_candidate_slabs(businesses: DataFrame, min_norm: Column) -> Column:
    """Count the leading slabs that contain a vector with norm at least ``min_norm``, or all slabs if it is null.

    Collects one value per slab to the driver, which is safe because there are at most a few dozen slabs.
    """
    max_norms = [
        max_norm
        for _, max_norm in businesses.groupBy("slab").agg(F.max("length")).collect()
    ]
    return size(
        F.filter(
            typed_literal(max_norms, "array<double>"),
            lambda max_norm: max_norm >= zeroifnull(min_norm),
        )
    )


def _score_tiles(
    user_slabs: DataFrame, businesses: DataFrame, rank: int, n: int, tile_size: int
) -> DataFrame:
    """Return the top ``n`` businesses for each (user, slab) pair, using tiled matrix multiplication.

    Scores below the user's threshold (``bar``) cannot reach their top ``n``, so they are dropped inside the task.
    """

    def score_tile(tile_users: pa.Table, tile_businesses: pa.Table) -> pa.Table:
        tile_users = tile_users if len(tile_businesses) else tile_users[:0]
        tile_businesses = tile_businesses.sort_by("business_id")
        rated_positions = tile_users["rated"].combine_chunks()
        tile_indices = pc.index_in(
            rated_positions.flatten(), tile_businesses["place"].combine_chunks()
        )
        excluded = (
            pc.list_parent_indices(rated_positions).filter(tile_indices.is_valid()),
            tile_indices.drop_null(),
        )
        factors = as_matrix(tile_users["features"], rank), as_matrix(
            tile_businesses["features"], rank
        )
        user_indices, business_indices, scores = top_n_dot_products(
            *factors, tuple(indices.to_numpy() for indices in excluded), n
        )
        ids = {
            "user_id": tile_users["user_id"].take(user_indices),
            "business_id": tile_businesses["business_id"].take(business_indices),
        }
        thresholds = tile_users["bar"].fill_null(-np.inf).to_numpy()
        return pa.table(ids | {"score": scores}).filter(
            scores >= thresholds[user_indices]
        )

    user_slabs, businesses, tile_keys = partition_into_tiles(
        user_slabs, businesses, ["slab"], (tile_size, tile_size)
    )
    tiles = user_slabs.groupBy(*tile_keys).cogroup(businesses.groupBy(*tile_keys))
    return tiles.applyInArrow(
        score_tile, "user_id string, business_id string, score double"
    )
