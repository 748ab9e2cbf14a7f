"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the smallest hash and continues with the
contracted graph. The graph shrinks by a constant factor per iteration regardless of its diameter,
and a high-degree node costs no more than a partial aggregate (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import lookup_join, salted_join
from civiclake.session import max_rows_per_task
from civiclake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list with columns ``one`` and ``other``.

    Returns ``node`` and ``component``, an arbitrary representative node of the component. Nodes
    with only self-loops are excluded. Once the remaining edge count fits in a single task, that
    task finishes the labelling, which saves the last few iterations.
    """
    edges = _normalize_edges(edges)
    merge_history = []
    while edges.count() > max_rows_per_task(edges.sparkSession):
        merge_targets = materialize(_find_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merge_targets)
        partly_relabelled = materialize(
            _relabel_endpoint(edges, "one", merge_targets).distinct()
        )
        edges = _normalize_edges(
            _relabel_endpoint(partly_relabelled, "other", merge_targets)
        )

    labels = _label_in_single_task(edges)
    for merge_targets in reversed(merge_history):
        target_labels = materialize(labels).withColumnRenamed("node", "target")
        labels = salted_join(
            merge_targets, target_labels, ["target"], ["node"], "left"
        ).select("node", F.coalesce("component", "target").alias("component"))
    return materialize(labels)


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component.

    If ``node_col`` is skewed, set ``spread_by`` to columns that vary per node to salt the join.
    """
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    if spread_by:
        labelled = lookup_join(df, labels, [node_col], spread_by, "left")
    else:
        labelled = df.join(labels, node_col, "left")
    return labelled.withColumn("component", F.coalesce("component", node_col))


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into ``roots`` by local union-find, mapping nodes to their component's min id."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        higher = np.maximum(roots[src], roots[dst])
        lower = np.minimum(roots[src], roots[dst])
        np.minimum.at(roots, higher, lower)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("target"),
        )
        for endpoint in ("one", "other")
    ]
    return (
        edges.select(
            F.explode(F.array("one", "other")).alias("node"),
            F.least(*ranked_endpoints).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["target"].alias("target"))
    )


def _relabel_endpoint(
    edges: DataFrame, endpoint: str, merge_targets: DataFrame
) -> DataFrame:
    joined = salted_join(
        edges,
        merge_targets.withColumnRenamed("node", endpoint),
        [endpoint],
        ["one", "other"],
    )
    return joined.drop(endpoint).withColumnRenamed("target", endpoint)


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        endpoints, nodes = pd.factorize(pd.concat(frames).to_numpy().ravel())
        roots = merge_components(
            np.arange(len(nodes)), endpoints[0::2], endpoints[1::2]
        )
        yield pd.DataFrame({"node": nodes, "component": nodes[roots]})

    node_type = edges.schema["one"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(
        label_partition, f"node {node_type}, component {node_type}"
    )
