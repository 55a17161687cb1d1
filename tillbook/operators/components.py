"""Connected components by randomised contraction.

Each iteration merges every node into a connected node, chosen by a new random priority. This
shrinks any graph, even a long chain, by a constant fraction, so the number of iterations is
logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node`` in an edge list with bigint columns ``(a, b)``.

    The component id is the id of an arbitrary node in that component.
    """
    scratch = Scratch(edges.sparkSession)
    edges = scratch.stage(edges.select("a", "b"))
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(scratch.stage(_choose_merges(edges, seed=len(merges))))
        edges = scratch.stage(_contract_edges(edges, merges[-1]))

    labels = merges.pop()
    for mapping in reversed(merges):
        final_labels = labels.toDF("component", "final")
        labels = scratch.stage(
            lookup_join(mapping, final_labels, "component", "left").select(
                "node", coalesce("final", "component").alias("component")
            )
        )
    return labels


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node reachable within a single batch of edges.

    Following full paths within a batch, rather than single edges, avoids many late iterations in
    which only a few long chains remain.
    """
    # Multiplying by an odd number permutes the 64-bit integers, so priorities never tie.
    multiplier = random.Random(seed).getrandbits(63) | 1

    def merge_within_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
            priority, first_indices, inverse_indices = np.unique(
                endpoints * multiplier, True, True
            )
            a, b = inverse_indices.reshape(2, -1)
            root = np.arange(len(priority))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            nodes = endpoints[first_indices]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "priority": priority[root]}
            )

    return (
        edges.mapInArrow(
            merge_within_batch, "node bigint, root bigint, priority bigint"
        )
        .groupBy("node")
        .agg(min_by("root", "priority").alias("component"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel edge endpoints with their merged nodes, dropping self-loops and duplicates."""
    relabelled = lookup_join(edges, merges.toDF("a", "new_a"), "a")
    relabelled = lookup_join(relabelled, merges.toDF("b", "new_b"), "b", source=edges)
    return (
        relabelled.filter("new_a != new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
