"""Connected components for in-memory and distributed graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from feedgauge.llm.tables import prepare_lookup
from feedgauge.session import materialize


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to ``root``, the smallest node in its component.

    Root nodes are omitted. Edges point from larger to smaller nodes. In each iteration, a node picks its smallest
    target as its parent, links its other targets to that parent, and moves to its grandparent (pointer jumping).
    Path lengths halve and the edge count never grows. The edges of a high-degree node are only aggregated and
    joined, never collected in a single task.
    """
    endpoint_cols = edges.columns
    pointers = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    pointers = materialize(pointers.filter(col("node") != col("root")))
    while True:
        parents = prepare_lookup(
            pointers.groupBy("node").agg(F.min("root").alias("best"))
        )
        relinked_edges = (
            pointers.join(parents, "node")
            .filter(col("root") != col("best"))
            .select(
                col("root").alias("node"),
                col("best").alias("root"),
                lit(True).alias("moved"),
            )
        )
        shortcut_edges = parents.join(
            parents.toDF("best", "beyond"), "best", "left"
        ).select(
            "node",
            coalesce("beyond", "best").alias("root"),
            col("beyond").isNotNull().alias("moved"),
        )
        pointers = materialize(shortcut_edges.unionByName(relinked_edges).distinct())
        if not pointers.filter("moved").count():
            return pointers.drop("moved")
