"""Find connected documents in candidate groups using exact Jaccard similarity of shingle sets.

Documents are compared in *tiles* of bounded size, and each tile returns a spanning forest instead
of all similar pairs. A small group fits in one tile. A large group is first compared block by
block, which connects close duplicates in linear time. Only members still outside the group's
largest component are then compared with all other members, so no connection is missed.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from callmetry.llm import vectors
from callmetry.llm.batches import CHUNK_BYTES, map_groups
from callmetry.llm.components import connected_components
from callmetry.llm.joins import ROW_COUNT_COLUMN, salted_join
from callmetry.llm.shingles import ShingleSets
from callmetry.llm.staging import Staging

# About 1 in N members of a block is replicated to its parent block to connect the two.
_BRIDGE_INTERVAL = 16


@dataclass(frozen=True)
class BlockSize:
    """Approximate document and shingle limits per block. A tile holds up to two blocks."""

    documents: int = 512
    shingles: int = 500_000

    def blocks(self, n_docs: Column, n_shingles: Column) -> Column:
        """Return the number of blocks needed for the given document and shingle totals."""
        return ceil(greatest(n_docs / self.documents, n_shingles / self.shingles))


@dataclass(frozen=True)
class JaccardComparison:
    """Exact Jaccard comparison of documents within candidate groups.

    Attributes:
        docs: Documents with ``doc_id`` and ``text``.
        shingle_words: Shingle size in words.
        threshold: Minimum Jaccard similarity for two documents to be linked.
    """

    docs: DataFrame
    shingle_words: int
    threshold: float
    size: BlockSize
    staging: Staging

    def components(self, members: DataFrame) -> DataFrame:
        """Return the :func:`connected_components` of all verified links within groups.

        ``members`` is a materialized table of ``anchor`` (group id), ``doc_id`` and ``n_shingles``.
        """
        n_blocks = self.size.blocks(count("*"), F.sum("n_shingles")).alias("blocks")
        sizes = members.groupBy("anchor").agg(
            count("*").alias(ROW_COUNT_COLUMN), n_blocks
        )
        groups, n_large_groups = self.staging.store_measured(
            sizes, count_if(col("blocks") > 1)
        )
        if not n_large_groups:
            return connected_components(
                self._links(members.withColumn("tile", xxhash64("anchor")))
            )

        members = self.staging.store(salted_join(members, groups, ["anchor"]))
        roots = connected_components(self._links(_build_bridged_tiles(members)))
        remaining_links = self._links(
            self._remaining_tiles(members.filter("blocks > 1"), roots)
        )
        return connected_components(remaining_links.union(roots))

    def _links(self, tiles: DataFrame) -> DataFrame:
        tiles_by_doc = self.staging.lookup(
            tiles.groupBy("doc_id").agg(collect_set("tile").alias("tiles"))
        )
        texts = self.docs.join(tiles_by_doc, "doc_id").select(
            explode("tiles").alias("tile"), "doc_id", "text"
        )
        compare = partial(
            _cluster_tiles, shingle_words=self.shingle_words, threshold=self.threshold
        )
        return self.staging.store(
            map_groups(texts, "tile", compare, "node long, parent long")
        )

    def _remaining_tiles(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Pair each block outside a group's largest component with the group's other blocks."""
        members_with_roots = self.staging.store(
            members.join(roots, col("doc_id") == col("node"), "left").select(
                "anchor",
                "doc_id",
                "n_shingles",
                coalesce("root", "doc_id").alias("root"),
            )
        )
        component_sizes = members_with_roots.groupBy("anchor", "root").agg(
            count("*").alias("documents"), F.sum("n_shingles").alias("shingles")
        )
        largest = F.max(struct("documents", "root", "shingles"))
        outer_totals = [
            F.sum(name) - largest[name] for name in ("documents", "shingles")
        ]
        group_stats = component_sizes.groupBy("anchor").agg(
            F.sum("documents").alias(ROW_COUNT_COLUMN),
            largest["root"].alias("main"),
            self.size.blocks(*outer_totals).alias("outer"),
            self.size.blocks(largest["documents"], largest["shingles"]).alias("inner"),
        )
        n_outer = col("outer")
        n_inner = col("inner")
        is_inner = col("root") == col("main")
        partners = sequence(
            lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
        )
        block_pair = least("block", "partner"), greatest("block", "partner")
        return (
            salted_join(members_with_roots, self.staging.store(group_stats), ["anchor"])
            .withColumn("partner", explode(when(n_outer > 0, partners)))
            .withColumn(
                "block",
                when(is_inner, n_outer + _assign_block(n_inner)).otherwise(
                    _assign_block(n_outer)
                ),
            )
            .filter("partner != block")
            .select("doc_id", xxhash64("anchor", *block_pair).alias("tile"))
        )


def _build_bridged_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating some members to link blocks into a binary tree."""
    block = _assign_block(coalesce("blocks", lit(1)))
    parent = when(
        pmod(F.hash("doc_id"), lit(_BRIDGE_INTERVAL)) == 0, shiftright(block, 1)
    )
    assignments = members.withColumn(
        "block", explode(array_compact(array(block, parent)))
    )
    return assignments.select("doc_id", xxhash64("anchor", "block").alias("tile"))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "anchor"), n_blocks)


def _cluster_tiles(
    tiles: pa.RecordBatch, shingle_words: int, threshold: float
) -> pa.RecordBatch:
    """Link each document to the smallest id in its connected component within the tile."""
    tiles = tiles.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    # Drop duplicate rows, which would only inflate the tile.
    new_tile, new_id = (
        vectors.is_run_start(tiles[key].to_numpy()) for key in ("tile", "doc_id")
    )
    tiles = tiles.filter(new_tile | new_id)
    ids = tiles["doc_id"].to_numpy()
    offsets = vectors.run_offsets(tiles["tile"].to_numpy())
    byte_offsets = vectors.lengths_to_offsets(
        pc.binary_length(tiles["text"]).fill_null(0).to_numpy()
    )
    parents = np.arange(len(ids))
    for first, last in pairwise(
        vectors.run_offsets(byte_offsets[offsets[:-1]] // CHUNK_BYTES)
    ):
        start, end = offsets[first], offsets[last]
        shingle_sets = ShingleSets.of(tiles["text"][start:end], shingle_words)
        pairs = [
            np.add(
                shingle_sets.between(tile_start, tile_end).similar_pairs(threshold),
                tile_start,
            )
            for tile_start, tile_end in pairwise(offsets[first : last + 1] - start)
        ]
        parents[start:end] = start + vectors.find_component_roots(
            end - start, *np.hstack(pairs)
        )
    has_parent = ids[parents] != ids
    return pa.record_batch(
        {"node": ids[has_parent], "parent": ids[parents[has_parent]]}
    )
