"""Near-duplicate embedding detection: find candidates by sorted-projection ``collisions``, then verify by exact cosine.

Collisions are counted within tasks, one tile pair at a time, and are never shuffled. A window covers a fixed fraction
of all vectors, so counting across a whole label would be quadratic in its size. Each label is therefore hashed into
buckets by sign random projections (Charikar, STOC 2002), using as many LSH tables as the target recall requires.
The ``deal`` column holds the table index.

Only a vector's quantized projections (``levels``, one byte each) are replicated to every table. The full vector is
fetched only for buckets in which it has a candidate. A pair is linked only in the first table where it shares a bucket,
so each edge is counted exactly once without materializing the full edge list.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    xxhash64,
)

from sparkmine.functions.literals import typed_literal
from sparkmine.llm.collisions import CollisionSearch
from sparkmine.llm.components import UnionFind, with_component_ids
from sparkmine.llm.frames import with_derived_columns, fields, store
from sparkmine.llm.grid import serialize_rows, deserialize_rows
from sparkmine.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_lookup_table,
    total_bytes,
)
from sparkmine.parallelism import choose_num_partitions
from sparkmine.workspace import measure

TILE_SIZE = 8_192
TILES_PER_TASK = 32

_SCOPE_KEYS = ("label", "length")
_BUCKET_KEYS = (*_SCOPE_KEYS, "deal", "bucket")
_PAYLOAD_COLUMNS = ("node", "copies", "levels", "embedding")


def group_similar_embeddings(
    embeddings: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group rows of ``vec_id``, ``embedding`` and ``label`` into connected components by cosine similarity.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id``
    (the smallest id in the component) and ``kept`` (whether that is the row's own id). Only vectors with the same
    dimension and label are compared. A row has no links if its label is null, or if its vector is null, empty, zero,
    or contains a null or non-finite value. Duplicate rows are linked like any identical vectors, which are deduplicated
    before the search. Rows with a null id are linked but never supply the component id. ``tile_size`` does not affect
    the result.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    is_valid = coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))
    vectors = store(
        rows.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )
    edges = store(_find_edges(vectors, search, tile_size), "vector-links")
    neighbor_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    link_counts = lookup_join(vectors, neighbor_counts, "node", "left").selectExpr(
        "label", "embedding", "node", "copies - 1 + coalesce(partners, 0) AS n_links"
    )
    members = lookup_join(
        rows.filter(is_valid), link_counts, ["label", "embedding"]
    ).select("vec_id", "n_links", "node")
    singletons = rows.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    grouped = singletons.unionByName(
        with_component_ids(members, edges, "vec_id").drop("node")
    )
    return grouped.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _find_edges(
    vectors: DataFrame, search: CollisionSearch, tile_size: int
) -> DataFrame:
    """Return each linked ``node`` per tile pair, with its neighbor count and an ``other`` node in its component."""
    scoped = vectors.withColumn("length", size("embedding"))
    sign_bits = scoped.groupBy(*_SCOPE_KEYS).agg(
        _optimal_sign_bits(count("*"), search).alias("signs")
    )
    projections = _project_embedding(col("embedding"), col("signs"), search)
    projected = with_derived_columns(
        lookup_join(scoped, materialize_lookup_table(sign_bits), _SCOPE_KEYS),
        projections,
        fields("levels", "buckets"),
    )
    projected = store(projected, "projected-vectors")

    # Hash collisions between bucket keys only add false candidates, since the second pass groups by the exact key.
    bucketed = projected.selectExpr("*", "posexplode(buckets) AS (deal, bucket)")
    bucketed = bucketed.select(
        xxhash64(*_BUCKET_KEYS).alias("key"), "node", "deal", "levels"
    )
    candidates = _apply_to_tile_pairs(
        bucketed,
        ["key"],
        tile_size,
        partial(_find_candidate_nodes, search),
        "node bigint, deal int",
    )
    candidate_vectors = lookup_join(
        store(candidates.distinct(), "suspect-vectors"), projected, "node"
    ).selectExpr(
        *_SCOPE_KEYS,
        "deal",
        "buckets[deal] AS bucket",
        "slice(buckets, 1, deal) AS earlier",
        *_PAYLOAD_COLUMNS,
    )
    verify = partial(_verify_edges, search)
    return _apply_to_tile_pairs(
        candidate_vectors,
        _BUCKET_KEYS,
        tile_size,
        verify,
        "node bigint, other bigint, partners bigint",
    )


def _apply_to_tile_pairs(
    df: DataFrame,
    bucket_keys: Sequence[str],
    tile_size: int,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Split each bucket into tiles and call ``func(left, right, are_same)`` on every tile pair, including self-pairs."""
    buckets = df.groupBy(*bucket_keys).count().filter("count > 1")
    buckets = buckets.withColumn("tiles", ceil(col("count") / tile_size))
    buckets, metrics = measure(
        buckets, sent=expr("nvl(sum(count * tiles), 0)"), bytes=total_bytes(buckets)
    )
    pair_keys = {"low": least("tile", "partner"), "high": greatest("tile", "partner")}

    def process_tile_pair(rows: pa.Table) -> pa.Table:
        left, right = (
            rows.filter(pc.equal(rows["tile"], rows[key])) for key in ("low", "high")
        )
        return func(left, right, rows["low"][0] == rows["high"][0])

    return (
        lookup_join(
            df, broadcast_if_small(buckets.drop("count"), metrics["bytes"]), bucket_keys
        )
        .selectExpr("*", "pmod(xxhash64(node), tiles) AS tile")
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS partner")
        .withColumns(pair_keys)
        .drop("tiles", "partner")
        .repartition(
            choose_num_partitions(
                df.sparkSession, metrics["sent"], TILES_PER_TASK * tile_size
            ),
            *bucket_keys,
            *pair_keys,
        )
        .groupBy(*bucket_keys, *pair_keys)
        .applyInArrow(process_tile_pair, schema)
    )


def _optimal_sign_bits(num_vectors: Column, search: CollisionSearch) -> Column:
    """Return the number of sign bits that minimizes shuffle and collision-counting cost for ``num_vectors`` vectors.

    At least one bit is used if the threshold allows it, so that a pair's recall does not depend on its label's size.
    """

    def with_cost(option: Column) -> Column:
        cost = option["deals"] * (
            search.bucket_size + num_vectors / F.pow(2, option["signs"])
        )
        return struct(cost.alias("cost"), option["signs"].alias("signs"))

    options = [
        {"signs": num_bits, "deals": num_tables}
        for num_bits, num_tables in search.deals_by_signs.items()
    ]
    options_literal = typed_literal(
        options[1:] or options, "array<struct<signs: int, deals: int>>"
    )
    return array_min(transform(options_literal, with_cost))["signs"]


def _find_candidate_pairs(
    search: CollisionSearch, left: pa.Table, right: pa.Table, are_same: bool
) -> Iterable[tuple]:
    if not (len(left) and len(right)):
        return []
    levels = (
        deserialize_rows(tile["levels"].combine_chunks(), np.uint8, search.projections)
        for tile in (left, right)
    )
    return search.candidates(*levels, are_same)


def _find_candidate_nodes(
    search: CollisionSearch, left: pa.Table, right: pa.Table, are_same: bool
) -> pa.Table:
    has_candidate = np.zeros(len(left) + len(right), bool)
    for rows, columns, _ in _find_candidate_pairs(search, left, right, are_same):
        has_candidate[rows] = has_candidate[len(left) + columns] = True
    return (
        pa.concat_tables([left, right]).select(["node", "deal"]).filter(has_candidate)
    )


def _verify_edges(
    search: CollisionSearch, left: pa.Table, right: pa.Table, are_same: bool
) -> pa.Table:
    combined = pa.concat_tables([left, right])
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    prior_buckets = _to_matrix(combined["earlier"].combine_chunks())
    unit_vectors = _l2_normalize(combined["embedding"].combine_chunks())
    union_find = UnionFind(len(nodes))
    neighbor_counts = np.zeros(len(nodes), np.int64)
    for rows, columns, is_edge in _find_candidate_pairs(search, left, right, are_same):
        columns += len(left)
        for left_buckets, right_buckets in zip(
            prior_buckets[rows].T, prior_buckets[columns].T
        ):
            is_edge &= left_buckets[:, None] != right_buckets
        is_edge &= unit_vectors[rows] @ unit_vectors[columns].T >= search.min_cosine
        neighbor_counts[rows] += is_edge @ copies[columns]
        neighbor_counts[columns] += copies[rows] @ is_edge
        row_indices, column_indices = np.nonzero(is_edge)
        union_find.link(rows[row_indices], columns[column_indices])
    return pa.table(
        {"node": nodes, "other": nodes[union_find.roots], "partners": neighbor_counts}
    ).filter(neighbor_counts > 0)


def _project_embedding(
    embedding: Column, sign_bits: Column, search: CollisionSearch
) -> Column:
    def project(vectors: pa.Array, bit_counts: pa.Array) -> pa.Array:
        shapes = np.column_stack([pc.list_value_length(vectors), bit_counts])
        indices, results = [], []
        for shape in np.unique(shapes, axis=0):
            indices.append(np.flatnonzero((shapes == shape).all(axis=1)))
            unit_vectors = _l2_normalize(vectors.take(indices[-1]))
            bucket_ids = search.buckets(unit_vectors, shape[1])
            buckets = pa.FixedSizeListArray.from_arrays(
                bucket_ids.ravel(), bucket_ids.shape[1]
            ).cast(pa.list_(pa.int32()))
            results.append(
                pa.StructArray.from_arrays(
                    [serialize_rows(search.levels(unit_vectors)), buckets],
                    ["levels", "buckets"],
                )
            )
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(indices)))

    return arrow_udf(project, "levels binary, buckets array<int>")(embedding, sign_bits)


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Normalize to unit length in float64, scaling by the largest magnitude first so the squares cannot overflow."""
    values = _to_matrix(vectors).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
