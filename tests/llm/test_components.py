"""Tests for connected components and tile pair generation."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array

from sparkmine.llm.components import UnionFind, connected_components
from sparkmine.llm.tiles import build_tile_pairs
from tests.llm.support import reference_connected_components
from tests.support import create_df


@given(
    st.lists(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))), max_size=3)
)
def test_union_find_root_is_smallest_node_in_component(batches):
    union_find = UnionFind(30)
    for edges in batches:
        union_find.link(*np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(union_find.roots)) == reference_connected_components(
        range(30), itertools.chain(*batches)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(rng.sample(range(100, 160), 60)),
        *((999, leaf) for leaf in range(200, 500)),
        *((rng.randrange(-80, 0), rng.randrange(-80, 0)) for _ in range(60)),
        *[(7, 7), (600, 600), (2**63 - 1, -(2**63)), (1, 0), (1, 0)],
    ]
    expected = reference_connected_components(itertools.chain(*edges), edges)
    actual = connected_components(
        create_df(spark, edges, "node bigint, other bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("max_step, max_total", [(2, 2), (1, 9)])
def test_pairs_only_points_in_nearby_cells_exactly_once(spark, max_step, max_total):
    rng = random.Random(2)
    rows = [
        (point, point % 2, *((0, 0) if point < 80 else rng.choices(range(-2, 4), k=2)))
        for point in range(160)
    ]
    points = create_df(spark, rows, "point int, scope int, x int, y int").withColumn(
        "cell", array("x", "y")
    )
    tile_pairs = build_tile_pairs(points, 8, max_step, max_total).collect()

    pair_counts = Counter()
    for left, right, same_tile in tile_pairs:
        pair_counts.update(
            map(
                frozenset,
                (
                    itertools.combinations(left, 2)
                    if same_tile
                    else itertools.product(left, right)
                ),
            )
        )
    cell_offsets = {
        (a, b): (abs(a[2] - b[2]), abs(a[3] - b[3]))
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1]
    }
    expected_pairs = [
        (a[0], b[0])
        for (a, b), offset in cell_offsets.items()
        if max(offset) <= max_step and sum(offset) <= max_total
    ]
    assert pair_counts == Counter(map(frozenset, expected_pairs))
    assert max(len(pair.left) for pair in tile_pairs) <= 16
