"""Tests that mining frequent itemsets from a block uses little more memory than the block itself."""

import tracemalloc

import numpy as np
import pyarrow as pa

from sparkmine.kernels.bitmaps import frequent_sets, iter_item_suffixes
from sparkmine.operators.itemsets import mining
from tests.support import measure_peak_memory


def test_large_block_is_converted_to_bitmaps_in_chunks():
    num_baskets = 200_000
    items = (np.arange(num_baskets)[:, None] % 2 * 4 + np.arange(4)).ravel()
    baskets = pa.ListArray.from_arrays(np.arange(num_baskets + 1) * 4, items)
    tracemalloc.start()
    try:
        itemsets = list(frequent_sets(baskets, num_baskets // 2))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [support for _, support in itemsets] == [num_baskets // 2] * 30
    assert peak_bytes < 2 * items.nbytes


def test_read_group_streams_batches_and_downcasts_integers():
    suffixes = [[2, 4, 5, 127], [2, 3, 4, 128]]
    memory_ratios = []

    def generate_batches():
        for suffix in suffixes * 20:
            row = {"prefix": [1], "group": 0, "groups": 2, "heavy": [4], "tail": suffix}
            batch = pa.RecordBatch.from_pylist([row] * 500)
            memory_ratios.append(
                (pa.total_allocated_bytes() - bytes_before) / batch.nbytes
            )
            yield batch

    bytes_before = pa.total_allocated_bytes()
    prefix, baskets, item_mask, _ = mining._read_group(generate_batches())
    assert prefix == [1] and baskets.to_pylist() == [
        suffix for suffix in suffixes * 20 for _ in range(500)
    ]
    assert np.array_equal(item_mask, np.isin(baskets.flatten(), [2, 128]))
    assert baskets.type.value_type == pa.int16() and max(memory_ratios) < 8


def test_large_block_is_projected_in_chunks():
    num_baskets = 200_000
    items = (np.arange(20) * (1 + np.arange(num_baskets)[:, None] % 7)).astype(np.int32)
    baskets = pa.ListArray.from_arrays(np.arange(num_baskets + 1) * 20, items.ravel())
    item_mask = items.ravel() == 0
    ((item, suffixes),), peak_bytes = measure_peak_memory(
        lambda: list(iter_item_suffixes(baskets, item_mask))
    )
    assert (
        item == 0
        and len(suffixes) == num_baskets
        and np.array_equal(suffixes.flatten(), items[:, 1:].ravel())
    )
    assert peak_bytes < 2.5 * items.nbytes
