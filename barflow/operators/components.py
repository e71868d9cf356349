"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its local edges and contracts each into one of
its nodes, the leader. The edges between leaders form the next iteration's graph. A task sees at least
a node's own neighbours, so the graph shrinks by a constant factor per iteration and even a long chain
takes a logarithmic number of iterations. The edges of a high-degree node are split across tasks. Once
the remaining edges fit in a single task, that task computes the final components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.skew import lookup_join
from barflow.session import TASK_LINKS, materialize


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node in its connected component."""
    leader = np.arange(num_nodes)
    while (is_unmerged := leader[left] != leader[right]).any():
        left = leader[left[is_unmerged]]
        right = leader[right[is_unmerged]]
        np.minimum.at(leader, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(leader, leader[leader]):
            leader = leader[leader]
    return leader


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of ``min_rows`` rows plus at most one batch. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_leaders(
    task_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node in a task's edges to the lowest-ranked node in its local component."""
    for edges in _coalesce_batches(batches, task_links):
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        endpoint_codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[endpoint_codes] = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )

        rank_order = np.argsort(ranks)
        leaders = rank_order[
            _label_components(
                len(ranks), *np.split(np.argsort(rank_order)[endpoint_codes], 2)
            )
        ]
        nodes = endpoints.dictionary
        yield pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "leader": nodes.take(leaders),
                "rank": ranks[leaders],
            }
        )


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _propose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each task's candidate ``leader`` for each of its nodes. Nodes are ranked by a hash with ``seed``."""
    ranked = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    find_leaders = partial(_find_local_leaders, TASK_LINKS.get(edges.sparkSession))
    return ranked.mapInArrow(
        find_leaders, f"node {node_type}, leader {node_type}, rank bigint"
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader`` from its own component."""
    symmetric_edges = (
        edges.unionByName(edges.toDF("b", "a"))
        .hint("rebalance", "a")
        .sortWithinPartitions("a")
    )
    return (
        _propose_leaders(symmetric_edges, seed)
        .groupBy("node")
        .agg(F.min(F.struct("rank", "leader"))["leader"].alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = lookup_join(df, leaders.toDF(column, "_next"), [column], "left")
    return joined.withColumn(column, F.coalesce("_next", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` connected to another in the two-column edge list ``edges``."""
    edges = materialize(_deduplicate_links(edges.toDF("a", "b")))
    leader_mappings = []
    while edges.count() > TASK_LINKS.get(edges.sparkSession):
        leaders = materialize(_merge_neighbours(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(
            _deduplicate_links(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )
        )

    # Resolve labels in reverse order so that the large mapping from the first iteration is joined only once.
    labels = materialize(
        _propose_leaders(edges.coalesce(1), seed=len(leader_mappings)).select(
            "node", "leader"
        )
    )
    while leader_mappings:
        labels = materialize(
            _replace_with_leaders(leader_mappings.pop(), "leader", labels)
        )
    return labels.toDF("node", "component")
