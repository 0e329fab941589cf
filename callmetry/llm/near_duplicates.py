"""Deduplicate documents by clustering exact and near duplicates and keeping one per cluster."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from callmetry.llm import vectors
from callmetry.llm.batches import map_texts, array_from_offsets
from callmetry.llm.chosen_path import ForestConfig, find_candidate_groups
from callmetry.llm.exact_links import BlockSize, JaccardComparison
from callmetry.llm.joins import ROW_COUNT_COLUMN, salted_join
from callmetry.llm.shingles import SKETCH_SIZE, ShingleSets
from callmetry.llm.staging import Staging
from callmetry.llm.tables import select_id_and_text
from callmetry.sources.scratch import materialize_with_metric

_DOCUMENTS_PER_FILE = 15_000

# Two independent 64-bit hashes of the full shingle set.
_SHINGLE_SET_KEY = ["set_hash", "set_check"]
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_hash long, set_check long, sketch binary"
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ForestConfig | None = None,
    block_size: BlockSize | None = None,
) -> DataFrame:
    """Find the connected components of the graph linking documents with similar shingle sets.

    Text is tokenized on ASCII whitespace, with ASCII letters lowercased. Identical shingle sets are
    deduplicated first, so exact duplicates add no comparison cost. Chosen-path trees over MinHash
    sketches then generate candidate groups, and every link is verified on the full shingle sets.

    Each input row produces one output row. Null texts and texts without words have an empty set
    and are never linked. Rows with the same id are treated as duplicates of one document. Rows
    with a null id are never linked and always kept.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the document's component)
        and ``kept`` (whether ``component_id`` equals ``doc_id``).
    """
    forest = forest or ForestConfig()
    docs = select_id_and_text(docs)
    sketch_plan = map_texts(
        docs, partial(_compute_sketches, shingle_words=shingle_words), _SKETCH_SCHEMA
    )
    sketches, n_docs = materialize_with_metric(sketch_plan, count("*"))
    staging = Staging.for_rows(n_docs, _DOCUMENTS_PER_FILE)
    unique_sets = staging.store(
        sketches.groupBy(*_SHINGLE_SET_KEY, "n_shingles", "sketch").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias(ROW_COUNT_COLUMN)
        )
    )
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    linkable_sets = unique_sets.filter(is_linkable)
    candidates = find_candidate_groups(
        linkable_sets.select("doc_id", "sketch"), forest, staging
    )
    members = staging.store(
        candidates.join(
            linkable_sets.select("doc_id", "n_shingles"), "doc_id"
        ).distinct()
    )
    comparison = JaccardComparison(
        docs, shingle_words, forest.threshold, block_size or BlockSize(), staging
    )
    roots = comparison.components(members).withColumnRenamed("node", "doc_id")

    # A set may have many duplicates, so look up its root once and propagate it with a salted join.
    set_roots = staging.store(
        unique_sets.join(roots, "doc_id", "left")
        .filter(col("root").isNotNull() | (col(ROW_COUNT_COLUMN) > 1))
        .select(
            *_SHINGLE_SET_KEY,
            ROW_COUNT_COLUMN,
            coalesce("root", "doc_id").alias("root"),
        )
    )
    component_id = coalesce(when(is_linkable, col("root")), "doc_id")
    return salted_join(
        sketches.drop("sketch"), set_roots, _SHINGLE_SET_KEY, "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _compute_sketches(docs: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    sets = ShingleSets.of(docs["text"], shingle_words)
    sketch_offsets = np.arange(len(docs) + 1) * SKETCH_SIZE
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sets.sizes(),
            "set_hash": vectors.list_sums(sets.hashes, sets.offsets).view(np.int64),
            "set_check": vectors.list_sums(
                vectors.splitmix64(sets.hashes), sets.offsets
            ).view(np.int64),
            "sketch": array_from_offsets(
                sets.sketches().ravel(), sketch_offsets, pa.binary()
            ),
        }
    )
