"""Generate candidate groups of similar documents using chosen-path similarity join trees.

Each node samples a few positions of the MinHash sketch and routes each document to one child per
position, based on its token there. A node samples ``1 / threshold`` positions on average, so a
pair at the threshold is expected to share one path at any depth, while dissimilar pairs are
separated (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    sequence,
    transform,
    xxhash64,
)

from callmetry.llm import vectors
from callmetry.llm.batches import Batches, map_groups
from callmetry.llm.joins import ROW_COUNT_COLUMN, salted_join
from callmetry.llm.shingles import SKETCH_SIZE, sketches_to_matrix
from callmetry.llm.staging import Staging

_BRANCH_SCHEMA = "node long, doc_id long, near_pivot boolean"
_GROUP_SCHEMA = "anchor long, doc_id long"
_LEAF_ROWS_PER_BATCH = 20_000


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the chosen-path forest.

    Attributes:
        threshold: Minimum Jaccard similarity of the pairs to find.
        recall: Worst-case probability of finding a pair: one exactly at the threshold, in nodes
            that stay large down to the maximum depth. Recall is much higher for other pairs.
        leaf_size: Nodes of up to this many documents are compared exhaustively.
        levels_per_round: Number of tree levels to descend between node size checks.
        max_rounds: Nodes that are still large after this many rounds are emitted unsplit.
    """

    threshold: float = 0.8
    recall: float = 0.995
    leaf_size: int = 256
    levels_per_round: int = 3
    max_rounds: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("need 0 < threshold <= 1 and 0 < recall < 1")

    def min_agreement(self) -> int:
        """Return how many sketch tokens must match, using 0.1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreements()), (1 - self.recall) / 1000)
        )

    def trees(self) -> int:
        """Return the minimum number of trees needed to reach the target recall."""
        pmf = self._agreements()
        similarity = np.linspace(0, 1, SKETCH_SIZE + 1)
        p_extra_child, n_children = math.modf(1 / self.threshold)
        p_hit = 1.0 * (np.arange(SKETCH_SIZE + 1) >= self.min_agreement())
        for _ in range(self.levels_per_round * self.max_rounds):
            p_miss = 1 - similarity * p_hit
            p_hit = 1 - p_miss**n_children * (
                1 - p_extra_child + p_extra_child * p_miss
            )
        return next(n for n in count(1) if pmf @ (1 - p_hit) ** n <= 1 - self.recall)

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        counts = range(SKETCH_SIZE + 1)
        return np.array(
            [
                math.comb(SKETCH_SIZE, k) * p_match**k * p_mismatch ** (SKETCH_SIZE - k)
                for k in counts
            ]
        )


def find_candidate_groups(
    sketches: DataFrame, forest: ForestConfig, staging: Staging
) -> DataFrame:
    """Group documents so that each similar pair shares a group, subject to the target recall.

    ``sketches`` is a materialized table of distinct ``doc_id`` and ``sketch``. A group is either a
    connected component of matching sketches in a small node, or an entire large node that
    branching cannot split. Groups are keyed by their smallest ``doc_id``, the anchor, so results
    from different trees merge into the same group.

    Returns:
        ``anchor`` and ``doc_id``, with one row per occurrence of a member rather than per pair.
    """
    branch = partial(_branch, forest=forest)
    node_size = col(ROW_COUNT_COLUMN)
    is_leaf = node_size <= forest.leaf_size
    roots = sequence(lit(1), lit(forest.trees())).cast("array<long>")
    parents = sketches.select(
        transform(roots, lambda tree: xxhash64(tree)).alias("nodes"),
        "doc_id",
        "sketch",
        lit(None).cast("binary").alias("pivot"),
    )
    final_assignments = []
    for rounds_left in reversed(range(forest.max_rounds)):
        # Branching twice, for the count and the join, is cheaper than materializing all paths.
        members = parents.mapInArrow(branch, _BRANCH_SCHEMA)
        # If most documents are similar to the pivot, further branching would only replicate them.
        should_split = (
            ~is_leaf & (2 * col("near_pivot") <= node_size) & lit(rounds_left > 0)
        )
        nodes, n_open_nodes = staging.store_measured(
            members.groupBy("node")
            .agg(
                F.count("*").alias(ROW_COUNT_COLUMN),
                F.min("doc_id").alias("anchor"),
                count_if("near_pivot").alias("near_pivot"),
            )
            .filter(node_size > 1)
            .select("node", ROW_COUNT_COLUMN, "anchor", should_split.alias("open")),
            count_if("open"),
        )
        assignments = staging.store(
            salted_join(members.drop("near_pivot"), nodes, ["node"])
        )
        final_assignments.append(assignments.filter(~col("open")))
        if not n_open_nodes:
            break
        parents = _with_pivots(
            assignments.filter("open"), nodes.filter("open"), sketches, staging
        )

    assignments = reduce(DataFrame.union, final_assignments)
    leaves = (
        assignments.filter(is_leaf).select("node", "doc_id").join(sketches, "doc_id")
    )
    cluster = partial(_cluster_leaves, min_agreement=forest.min_agreement())
    components = map_groups(
        leaves, "node", cluster, _GROUP_SCHEMA, _LEAF_ROWS_PER_BATCH
    )
    candidates = components.union(
        assignments.filter(~is_leaf).select("anchor", "doc_id")
    )
    return _merge_groups_by_anchor(staging.store(candidates.distinct()), staging)


def _merge_groups_by_anchor(members: DataFrame, staging: Staging) -> DataFrame:
    """Merge each group into the lowest-keyed group that contains its anchor.

    Different trees find the same duplicates with or without their smallest members. A single pass
    merges these nearly identical groups without transitively merging distant ones.
    """
    target_anchors = members.groupBy(col("doc_id").alias("anchor")).agg(
        F.min("anchor").alias("home")
    )
    sizes = members.groupBy("anchor").agg(F.count("*").alias(ROW_COUNT_COLUMN))
    remapped = salted_join(
        members, staging.store(sizes.join(target_anchors, "anchor")), ["anchor"]
    )
    return remapped.select(col("home").alias("anchor"), "doc_id")


def _with_pivots(
    members: DataFrame, nodes: DataFrame, sketches: DataFrame, staging: Staging
) -> DataFrame:
    """Join each node member to its own sketch and to the pivot, the sketch of the node's anchor."""
    anchor_sketches = sketches.select(
        col("doc_id").alias("anchor"), col("sketch").alias("pivot")
    )
    pivots = staging.store(
        nodes.join(anchor_sketches, "anchor").select("node", ROW_COUNT_COLUMN, "pivot")
    )
    with_pivot = salted_join(members.select("node", "doc_id"), pivots, ["node"])
    with_sketches = with_pivot.join(sketches, "doc_id")
    return staging.store(
        with_sketches.select(array("node").alias("nodes"), "doc_id", "sketch", "pivot")
    )


def _branch(batches: Batches, forest: ForestConfig) -> Iterator[pa.RecordBatch]:
    """Route documents down ``levels_per_round`` levels. Each node's id seeds its sampling."""
    min_agreement = forest.min_agreement()
    for batch in filter(len, batches):
        sketches = sketches_to_matrix(batch["sketch"])
        near_pivot = np.zeros(len(batch), bool)
        if not batch["pivot"].null_count:
            near_pivot = (sketches == sketches_to_matrix(batch["pivot"])).sum(
                axis=1
            ) >= min_agreement
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        rows = batch["nodes"].value_parent_indices().to_numpy()
        for _ in range(forest.levels_per_round):
            seeds = vectors.splitmix64(nodes)
            parent, child = vectors.lengths_to_indices(
                (1 / forest.threshold + seeds / 2.0**64).astype(int)
            )
            rows = rows[parent]
            paths = vectors.splitmix64(seeds[parent] + child.view(np.uint64))
            nodes = vectors.splitmix64(
                paths + sketches[rows, paths % np.uint64(SKETCH_SIZE)]
            )
        yield pa.record_batch(
            {
                "node": nodes.view(np.int64),
                "doc_id": batch["doc_id"].take(rows),
                "near_pivot": near_pivot[rows],
            }
        )


def _cluster_leaves(leaves: pa.RecordBatch, min_agreement: int) -> pa.RecordBatch:
    """Compare sketches pairwise within each leaf and group matches into connected components.

    Each iteration compares every row with the one ``shift`` rows later, in all leaves at once.
    """
    leaves = leaves.sort_by([("node", "ascending"), ("doc_id", "ascending")])
    ids = leaves["doc_id"].to_numpy()
    sketches = sketches_to_matrix(leaves["sketch"])
    offsets = vectors.run_offsets(leaves["node"].to_numpy())
    leaf_ends = np.repeat(offsets[1:], np.diff(offsets))
    rows = roots = np.arange(len(ids))
    for shift in range(1, int(np.diff(offsets).max())):
        rows = rows[rows + shift < leaf_ends[rows]]
        unmerged = rows[roots[rows] != roots[rows + shift]]
        matches = unmerged[
            (sketches[unmerged] == sketches[unmerged + shift]).sum(axis=1)
            >= min_agreement
        ]
        if len(matches):
            merged_roots = vectors.find_component_roots(
                len(ids), roots[matches], roots[matches + shift]
            )
            roots = merged_roots[roots]
    has_match = np.bincount(roots)[roots] > 1
    return pa.record_batch({"anchor": ids[roots[has_match]], "doc_id": ids[has_match]})
