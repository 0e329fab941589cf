"""Connected components of a graph whose largest component may not fit into one task.

Nodes are hashed into buckets (the ``lane`` column), and each edge belongs to the bucket of its
larger endpoint. In each round, a task contracts the edges in its buckets into stars, followed by
pointer jumping through the star roots. Within a bucket, only one *leader* points to a given root
and the other nodes point to that leader, so an entire component is never shuffled to a single key
(Park et al., "Partition Aware Connected Component Computation in Distributed Systems", 2016).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, when, xxhash64

from callmetry.llm import vectors
from callmetry.llm.batches import Batches, map_groups
from callmetry.llm.staging import Staging
from callmetry.operators.lookups import get_shuffle_partitions

_EDGE_SCHEMA = "node long, parent long"
_STAR_SCHEMA = "key long, node long, parent long, root long, stray boolean"


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``links`` is a materialized table of undirected edges between ``node`` and ``parent``.
    Duplicate edges, self-loops and edges with a null endpoint are ignored. Each round is also
    materialized, so losing an executor recomputes at most part of one round.
    """
    links = links.filter("node != parent")
    staging = Staging.for_rows(links.count(), links_per_task)
    n_buckets = max(get_shuffle_partitions(links), staging.files)
    bucket = pmod(xxhash64("node"), lit(n_buckets)).alias("lane")
    is_root_mapping = col("key") == col("node")
    key_root = F.min(when(is_root_mapping, col("root"))).over(Window.partitionBy("key"))
    new_parent = when(~is_root_mapping, col("above"))
    contract = partial(_contract_local_edges, at_a_time=links_per_task)
    n_changed = 1
    while n_changed:
        contracted = (
            links.select("node", "parent")
            .coalesce(staging.files)
            .mapInArrow(contract, _EDGE_SCHEMA)
        )
        stars = map_groups(
            contracted.select(bucket, "*"),
            "lane",
            _contract_to_stars,
            _STAR_SCHEMA,
            links_per_task,
        )
        updated_links = (
            stars.withColumn("above", key_root)
            .filter(col("parent").isNotNull())
            .select(
                "node",
                coalesce(new_parent, "parent").alias("parent"),
                "root",
                (col("stray") | new_parent.isNotNull()).alias("moved"),
            )
        )
        links, n_changed = staging.store_measured(updated_links, count_if("moved"))
    return links.select("node", "root")


def _contract_local_edges(batches: Batches, at_a_time: int) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star forests as a map-side combine before the shuffle."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= at_a_time:
            yield _build_star_forest(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_forest(pa.concat_batches(buffer))


def _build_star_forest(links: pa.RecordBatch) -> pa.RecordBatch:
    ids, _, roots = _find_local_roots(links)
    is_child = ids[roots] != ids
    return pa.record_batch({"node": ids[is_child], "parent": ids[roots[is_child]]})


def _find_local_roots(
    links: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted ids, plus indices into them for each edge's ``node`` and each id's root."""
    endpoints = np.append(links["node"].to_numpy(), links["parent"].to_numpy())
    ids, indices = np.unique(endpoints, return_inverse=True)
    children, parents = indices.reshape(2, -1)
    return ids, children, vectors.find_component_roots(len(ids), children, parents)


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Contract the edges in a batch of buckets to one edge per non-root node.

    Each non-root node emits a root mapping with its own id as ``key``. A leader's edge is instead
    emitted as a lookup keyed by its root, which co-locates it with that root's mappings. ``stray``
    flags remote nodes, which appear here only as parents of larger nodes and whose root has yet to
    be propagated to their own bucket.
    """
    ids, children, roots = _find_local_roots(links)
    buckets = np.full(len(ids), -1)
    buckets[children] = links["lane"].to_numpy()

    nodes = np.flatnonzero(roots != np.arange(len(ids)))
    roots, buckets = roots[nodes], buckets[nodes]
    _, leader_idx, star_idx = np.unique(
        buckets * len(ids) + roots, return_index=True, return_inverse=True
    )
    leaders = nodes[leader_idx][star_idx]
    is_remote = buckets < 0
    is_leader = (leaders == nodes) & ~is_remote
    root_mappings = {
        "key": ids[nodes],
        "node": ids[nodes],
        "parent": pa.array(ids[np.where(is_remote, roots, leaders)], mask=is_leader),
        "root": ids[roots],
        "stray": is_remote,
    }
    root_ids = ids[roots[is_leader]]
    root_lookups = [
        root_ids,
        ids[nodes[is_leader]],
        root_ids,
        root_ids,
        is_remote[is_leader],
    ]
    return pa.concat_batches(
        [
            pa.record_batch(root_mappings),
            pa.record_batch(root_lookups, list(root_mappings)),
        ]
    )
