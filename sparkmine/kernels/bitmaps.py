"""Itemset support counting over a block of baskets, using one bit per (item, basket) pair."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Itemsets counted per batch, sized so that their intersection bitmaps fit in the CPU cache.
ITEMSET_BATCH_SIZE = 1_024

# Baskets projected and converted to bitmaps per batch. Must be a multiple of the 64-bit word size.
BASKET_BATCH_SIZE = 1 << 14

# A block is split in half if its bitmaps could exceed this many bits.
MAX_BLOCK_BITS = 1 << 30


def pack_bitmaps(
    items: np.ndarray, baskets: np.ndarray, item_count: int, basket_count: int
) -> np.ndarray:
    """Build one bitmap row per item from distinct (item index, basket index) pairs."""
    word_count = (basket_count + 63) // 64
    bitmaps = np.zeros(item_count * word_count, np.uint64)
    np.add.at(
        bitmaps,
        items * word_count + (baskets >> 6),
        np.uint64(1) << (baskets & 63).astype(np.uint64),
    )
    return bitmaps.reshape(item_count, word_count)


def to_bitmap_matrix(bitmaps: pa.ChunkedArray, word_count: int) -> np.ndarray:
    """Convert a column of bitmaps, each a list of ``word_count`` longs, to a matrix with one bitmap per row."""
    return (
        bitmaps.combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, word_count)
    )


def popcount_rows(bitmaps: np.ndarray) -> np.ndarray:
    """Count the set bits in each row."""
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def count_itemset_support(
    baskets: pa.Array, itemsets: list[np.ndarray], item_count: int
) -> np.ndarray:
    """Count the baskets containing each itemset. ``itemsets`` has one matrix per size and one itemset per row."""
    supports = np.zeros(sum(map(len, itemsets)), np.int64)
    for itemset_offset, _, intersections in _iter_itemset_bitmaps(
        baskets, itemsets, item_count
    ):
        supports[itemset_offset : itemset_offset + len(intersections)] += popcount_rows(
            intersections
        )
    return supports


def find_containing_baskets(
    baskets: pa.Array, itemsets: list[np.ndarray], item_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of itemset and basket indices for every match counted by ``count_itemset_support``."""
    for itemset_offset, basket_offset, intersections in _iter_itemset_bitmaps(
        baskets, itemsets, item_count
    ):
        rows, words = np.nonzero(intersections)
        hits, bits = np.nonzero(
            np.unpackbits(
                intersections[rows, words].view(np.uint8), bitorder="little"
            ).reshape(-1, 64)
        )
        yield itemset_offset + rows[hits], basket_offset + 64 * words[hits] + bits


def iter_item_suffixes(
    baskets: pa.ListArray, item_mask: np.ndarray
) -> Iterator[tuple[int, pa.ListArray]]:
    """Yield each item that ``item_mask`` selects from the flattened baskets, with the basket suffixes after it."""
    items = baskets.flatten().to_numpy()
    basket_ends = np.cumsum(baskets.value_lengths().to_numpy())
    positions = np.flatnonzero(item_mask)
    positions = positions[np.argsort(items[positions], kind="stable")]
    selected_items, group_starts = np.unique(items[positions], return_index=True)
    for item, item_positions in zip(
        selected_items.tolist(), np.split(positions, group_starts[1:])
    ):
        lengths = (
            basket_ends[basket_ends.searchsorted(item_positions, "right")]
            - item_positions
            - 1
        )
        offsets = np.append(0, np.cumsum(lengths))
        suffix_items = np.empty(offsets[-1], items.dtype)
        shifts = item_positions + 1 - offsets[:-1]
        for start in range(0, len(item_positions), BASKET_BATCH_SIZE):
            batch = slice(start, min(start + BASKET_BATCH_SIZE, len(item_positions)))
            lo, hi = offsets[batch.start], offsets[batch.stop]
            suffix_items[lo:hi] = items[
                np.arange(lo, hi) + np.repeat(shifts[batch], lengths[batch])
            ]
        yield item, pa.ListArray.from_arrays(offsets, suffix_items)


def frequent_sets(
    baskets: pa.Array,
    min_support: int,
    get_extra_bitmaps: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[list[int], int]]:
    """Yield every non-empty itemset contained in at least ``min_support`` baskets, with its support.

    ``get_extra_bitmaps`` returns the given items' bitmaps over additional baskets that also count towards support.
    """
    items, supports = np.unique(baskets.flatten().to_numpy(), return_counts=True)
    extra_bitmaps = (
        get_extra_bitmaps(items)
        if get_extra_bitmaps
        else np.empty((len(items), 0), np.uint64)
    )
    supports += popcount_rows(extra_bitmaps)
    is_frequent = supports >= min_support
    starts = range(0, len(baskets), BASKET_BATCH_SIZE)
    batch_bitmaps = (
        _build_item_bitmaps(
            items[is_frequent], baskets[start : start + BASKET_BATCH_SIZE]
        )
        for start in starts
    )
    yield from _extend_prefix(
        [],
        items[is_frequent],
        np.hstack([*batch_bitmaps, extra_bitmaps[is_frequent]]),
        supports[is_frequent],
        min_support,
    )


def _build_item_bitmaps(items: np.ndarray, baskets: pa.Array) -> np.ndarray:
    rows = (
        pc.index_in(baskets.flatten(), pa.array(items))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    basket_indices = np.repeat(
        np.arange(len(baskets)), baskets.value_lengths().to_numpy()
    )
    return pack_bitmaps(
        rows[rows >= 0], basket_indices[rows >= 0], len(items), len(baskets)
    )


def _iter_itemset_bitmaps(
    baskets: pa.Array,
    itemsets: list[np.ndarray],
    item_count: int,
    basket_offset: int = 0,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield, per batch, the itemset offset, the basket offset and a bitmap of the baskets containing each itemset."""
    if min(item_count, len(baskets.flatten())) * len(baskets) > MAX_BLOCK_BITS:
        half = len(baskets) // 2
        yield from _iter_itemset_bitmaps(
            baskets[:half], itemsets, item_count, basket_offset
        )
        yield from _iter_itemset_bitmaps(
            baskets[half:], itemsets, item_count, basket_offset + half
        )
        return
    distinct_items, rows = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
    bitmaps = pack_bitmaps(
        rows,
        pc.list_parent_indices(baskets).to_numpy(),
        len(distinct_items) + 1,
        len(baskets),
    )
    item_to_row = np.full(item_count, len(distinct_items))
    item_to_row[distinct_items] = np.arange(len(distinct_items))
    itemset_offset = 0
    for size_group in itemsets:
        for start in range(0, len(size_group), ITEMSET_BATCH_SIZE):
            first_rows, *remaining_rows = item_to_row[
                size_group[start : start + ITEMSET_BATCH_SIZE]
            ].T
            intersections = bitmaps[first_rows]
            for item_rows in remaining_rows:
                intersections &= bitmaps[item_rows]
            yield itemset_offset + start, basket_offset, intersections
        itemset_offset += len(size_group)


def _extend_prefix(
    prefix: list[int],
    items: np.ndarray,
    bitmaps: np.ndarray,
    supports: np.ndarray,
    min_support: int,
) -> Iterator[tuple[list[int], int]]:
    for next_index, (item, support) in enumerate(
        zip(items.tolist(), supports.tolist()), start=1
    ):
        itemset = [*prefix, item]
        yield itemset, support
        if next_index < len(items):
            intersections = bitmaps[next_index:] & bitmaps[next_index - 1]
            counts = popcount_rows(intersections)
            frequent = np.flatnonzero(counts >= min_support)
            if len(frequent):
                yield from _extend_prefix(
                    itemset,
                    items[next_index + frequent],
                    intersections[frequent],
                    counts[frequent],
                    min_support,
                )
