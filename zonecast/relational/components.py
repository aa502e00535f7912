"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration merges every node into the neighbour with the lowest hash. This removes a constant fraction of
the nodes regardless of the graph's shape, so even a long chain takes a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize

# At or below this edge count, a single-task union-find is faster than further contraction.
LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return one (`node`, `component`) row per node in `edges`, which has bigint columns `a` and `b`.

    Each component is labelled with an arbitrary one of its nodes. Nodes with only self-loops are omitted.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while edges.count() > max_edges_per_task:
        contractions.append(
            materialize(_min_hash_neighbors(edges, seed=len(contractions)))
        )
        partly_relabeled = materialize(
            _relabel_nodes(edges, "a", "b", contractions[-1]).distinct()
        )
        edges = _normalize_edges(
            _relabel_nodes(partly_relabeled, "b", "a", contractions[-1])
        )
    labels = materialize(
        edges.repartition(1).mapInArrow(_union_find, "node bigint, component bigint")
    )
    for contraction in reversed(contractions):
        labels = materialize(_relabel_nodes(contraction, "component", "node", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS candidate"
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS component"))
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, salt_by: str, labels: DataFrame
) -> DataFrame:
    lookup = labels.selectExpr(f"node AS {node_col}", "component AS _label")
    joined = salted_join(df, lookup, node_col, salt_by, "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(b)] = find_root(a)
    nodes = list(parent)
    labels = {"node": nodes, "component": [find_root(node) for node in nodes]}
    yield pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in labels.items()}
    )
