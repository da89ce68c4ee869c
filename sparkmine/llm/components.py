"""Connected components of a similarity graph, computed locally within a task or distributed across the cluster."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from sparkmine.llm.frames import store
from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.workspace import measure


class UnionFind:
    """Union-find over nodes ``0`` to ``size - 1``, which lets a task emit one edge per node instead of every edge."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each ``left`` and ``right`` pair. Afterwards ``roots`` maps each node to its component's smallest node."""
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self.roots, grandparents := self.roots[self.roots]
            ):
                self.roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node of its component as ``root``. Root nodes are omitted.

    ``edges`` is a materialized table with ``node`` and ``other`` columns. In each iteration, a node takes its smallest
    lower neighbor as its parent. The edge to that parent is redirected to the grandparent (pointer jumping), and every
    other edge is moved to the parents of its endpoints. Path lengths halve each iteration and the edge count never
    grows. Only partial aggregations and splittable joins are used, so arbitrarily skewed component sizes are supported.
    """
    edges = edges.select(*_orient_edge(col("node"), col("other")))
    while True:
        edges = edges.filter("node <> other").select("node", "other")
        parents = materialize_lookup_table(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        edges_with_parents = lookup_join(
            lookup_join(edges, parents, "node"),
            parents.toDF("other", "beyond"),
            "other",
            "left",
        )
        is_parent_edge = col("other") == col("parent")
        updated_edges = edges_with_parents.select(
            *_orient_edge(
                when(is_parent_edge, col("node")).otherwise(col("parent")),
                coalesce("beyond", "other"),
            ),
            (~is_parent_edge | col("beyond").isNotNull()).alias("moved"),
        )
        edges, metrics = measure(
            updated_edges.groupBy("node", "other").agg(F.max("moved").alias("moved")),
            n=count_if("moved"),
        )
        if not metrics["n"]:
            return parents.toDF("node", "root")


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id`` to ``members``: the minimum ``id_column`` among rows whose nodes share a component."""
    members_with_root = lookup_join(
        members, connected_components(edges), "node", "left"
    )
    members_with_root = store(
        members_with_root.withColumn("root", coalesce("root", "node")),
        "component-members",
    )
    component_ids = members_with_root.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    return lookup_join(members_with_root, component_ids, "root").drop("root")


def _orient_edge(left: Column, right: Column) -> tuple[Column, Column]:
    return greatest(left, right).alias("node"), least(left, right).alias("other")
