"""Connected components, labeled by minimum node id, for graphs made up mostly of small stars."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode

from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

# Approximate number of edges a task holds in memory at a time.
LINKS_PER_PORTION = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges between the integer ids `a` and `b`.

    Edges are first contracted locally, in chunks within each partition, which resolves most
    components. Components that span multiple chunks are then merged by distributed contraction.
    """
    edges = materialize(edges)
    n_partitions = max(1, math.ceil(edges.count() / LINKS_PER_PORTION))
    local_roots = edges.coalesce(n_partitions).mapInArrow(
        _contract_edge_batches, "node bigint, root bigint"
    )
    node_roots = materialize(
        local_roots.groupBy("node").agg(
            F.min("root").alias("root"), collect_set("root").alias("roots")
        )
    )
    root_edges = node_roots.select(
        col("root").alias("a"), explode("roots").alias("b")
    ).filter("a != b")
    components = connected_components(root_edges)
    labels = components.groupBy("component").agg(F.min("node").alias("least"))
    root_labels = lookup_join(components, labels, "component").selectExpr(
        "node AS root", "least"
    )
    return lookup_join(node_roots, root_labels, "root").selectExpr(
        "node", "coalesce(least, root) AS component"
    )


def _contract_edge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(
            np.column_stack([batch[col_name].to_numpy() for col_name in ("a", "b")])
        )
        if sum(map(len, buffer)) >= LINKS_PER_PORTION:
            yield _contract_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _contract_edges(np.concatenate(buffer))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Union each root with its smallest neighbor and compress paths until no edge joins two roots."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch([nodes, nodes[root]], ["node", "root"])
