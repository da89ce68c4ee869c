"""Near-duplicate detection using SimHash fingerprints and exact, tiled comparison.

The Hamming distance between two fingerprints is at least the difference of their popcounts. The same holds for each
segment of a fingerprint, so the sum of the per-segment differences is a lower bound on the distance. Fingerprints with
equal popcounts are grouped into tiles, and a tile pair is pruned if its bound exceeds the radius (``max_distance``).
All remaining pairs are compared exhaustively with XOR and popcount, so no match is missed.

Pruning still leaves a constant fraction of all pairs. For many millions of fingerprints or more, the comparison is
therefore also blocked by band: near duplicates agree on at least one of ``radius + 1`` bands, and each band value is
a blocking key (``scope``). Blocking and segmentation affect only the cost, never the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bool_or,
    col,
    count,
    explode,
    lit,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from sparkmine.llm.components import UnionFind, with_component_ids
from sparkmine.llm.frames import split_by_key_filter, store
from sparkmine.llm.tiles import build_tile_pairs
from sparkmine.llm.words import text_or_empty
from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.parallelism import spread
from sparkmine.workspace import measure

FINGERPRINT_BITS = 64
HASH_SEED = 42
TILE_SIZE = 32_768

# Approximate number of cells (popcount combinations) that random fingerprints occupy, by segment count. At radius 3,
# 46%, 22% and 4% of all pairs remain after pruning, but more segments also produce more, sparser tiles.
_CELLS_BY_SEGMENTS = {1: 14, 2: 100, 4: 2_600}
_MIN_TILE_FILL = 1 / 128
_COMPARISON_BATCH_SIZE = 1 << 16
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null text: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and repeated shingles count once per occurrence. A text with fewer than
    ``shingle_words`` words is treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.array(
                [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
                np.int64,
            )
        )

    return arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts with no words are matched like any others.
    Duplicate rows get identical results. Rows with a null id are grouped too, but never determine ``component_id``.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = spread(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id", fingerprint
    )
    return group_fingerprints(
        store(fingerprints, "fingerprints"), max_distance, tile_size
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Group a materialized table of ``doc_id`` and ``fingerprint`` as described in ``group_by_simhash``.

    Fingerprints are deduplicated before comparison.
    """
    doc_nodes = fingerprints.select("doc_id", col("fingerprint").alias("node"))
    distinct_points, metrics = measure(
        doc_nodes.select(col("node").alias("point")).distinct(), n=count("*")
    )
    points = _assign_cells(
        distinct_points, metrics["n"] / (tile_size * _MIN_TILE_FILL), max_distance
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                src_nodes, dst_nodes = _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                if len(src_nodes):
                    yield pa.record_batch({"node": src_nodes, "other": dst_nodes})

    edges = build_tile_pairs(points, tile_size, max_distance, max_distance).mapInArrow(
        compare_tiles, "node bigint, other bigint"
    )
    grouped = with_component_ids(doc_nodes, store(edges, "fingerprint-links"), "doc_id")
    return grouped.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group found by ``group_by_simhash``.

    If several rows share a retained id, only one is kept. Rows with a null id cannot be identified, so all are kept.
    """
    keep_flags = (
        group_by_simhash(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(
            bool_or(col("doc_id") == col("component_id")).alias("kept"),
            count("*").alias("rows"),
        )
    )
    duplicates = store(
        keep_flags.filter("doc_id IS NOT NULL AND (NOT kept OR rows > 1)"),
        "near-duplicates",
    )
    unaffected, candidates = split_by_key_filter(
        docs, col("doc_id"), duplicates.select("doc_id")
    )
    # Avoid an anti join: the optimizer would push it below the key filter and end up shuffling every text.
    candidate_rows = candidates.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("order")
    )
    flagged = lookup_join(
        candidate_rows, materialize_lookup_table(duplicates), "doc_id", "left"
    )
    deduplicated = (
        flagged.filter("kept <=> true")
        .groupBy("doc_id")
        .agg(min_by("row", "order").alias("row"))
    )
    return unaffected.union(flagged.filter("kept IS NULL").select("row.*")).union(
        deduplicated.select("row.*")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _assign_cells(points: DataFrame, max_cells: float, max_distance: int) -> DataFrame:
    """Assign each fingerprint a ``scope`` and ``cell``, using the finest grid that ``max_cells`` allows."""
    scope, num_bands = lit(0), max_distance + 1
    if (
        num_bands
        < (band_cardinality := 1 << FINGERPRINT_BITS // num_bands)
        <= max_cells
    ):
        band_keys = transform(
            _split_fingerprint(col("point"), num_bands),
            lambda value, band: array(band, value),
        )
        scope, max_cells = explode(band_keys), max_cells / band_cardinality
    num_segments = max(
        (n for n, num_cells in _CELLS_BY_SEGMENTS.items() if num_cells <= max_cells),
        default=1,
    )
    popcounts = transform(
        _split_fingerprint(col("point"), num_segments),
        lambda segment: bit_count(segment),
    )
    return points.select("point", scope.alias("scope"), popcounts.alias("cell"))


def _split_fingerprint(fingerprint: Column, num_parts: int) -> Column:
    width = FINGERPRINT_BITS // num_parts
    return array(
        *(
            shiftrightunsigned(
                shiftleft(fingerprint, n * width), FINGERPRINT_BITS - width
            )
            for n in range(num_parts)
        )
    )


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fewer edges than fingerprints, with the same connected components as all matches between the two tiles."""
    union_find = UnionFind(len(left) + len(right))
    rows_per_batch = max(1, _COMPARISON_BATCH_SIZE // len(right))
    for start in range(0, len(left), rows_per_batch):
        distances = np.bitwise_count(
            (left[start : start + rows_per_batch, None] ^ right).view(np.uint64)
        )
        rows, columns = np.divmod(np.flatnonzero(distances <= max_distance), len(right))
        union_find.link(start + rows, len(left) + columns)
    nodes = np.concatenate([left, right])
    is_non_root = nodes != nodes[union_find.roots]
    return nodes[is_non_root], nodes[union_find.roots[is_non_root]]
