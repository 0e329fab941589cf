"""Detect benchmark contamination in training documents.

Each document is split into passages, which are used as queries against a BM25 index of the
benchmark items. Candidates are then verified by n-gram overlap with the question and the answer.
"""

import math
import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from callmetry.functions.nulls import zero_if_null
from callmetry.llm import vectors
from callmetry.llm.batches import map_texts
from callmetry.llm.bm25 import BM25Index
from callmetry.llm.tables import select_id_and_text
from callmetry.llm.texts import TextRanges, TextBuffer, byte_class
from callmetry.operators.lookups import computed_lookup, estimate_size_in_bytes
from callmetry.sources.scratch import materialize

_WORD_BYTES = byte_class(
    [*(string.ascii_lowercase + string.digits).encode(), *range(128, 256)]
)

_LEAK_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds and window sizes for leak detection.

    Attributes:
        min_score: Minimum BM25 score to retrieve an item, as a fraction of the item's self-score.
        gram_words: N-gram size in words. A question or answer word overlaps if it is covered by an
            n-gram shared with the passage. A shorter question or answer is a single n-gram.
        min_overlap: Minimum fraction of overlapping words for a question or answer to match.
        min_words: An item has leaked if its matched parts total this many words, or all its words.
        stride_words: Passage stride in words, raised to the longest item's length if needed.
            Passages are two strides long, so every item fits entirely within some passage.
    """

    min_score: float = 0.5
    gram_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 10
    stride_words: int = 64


def to_completion_items(benchmark: DataFrame) -> DataFrame:
    """Build items from ``item_id`` and ``text``, using the last quarter of words as the answer."""
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    answer_length = floor(array_size(words) / 4).cast("int")
    question_length = array_size(words) - answer_length
    return benchmark.select(
        "item_id",
        array_join(F.slice(words, 1, question_length), " ").alias("question"),
        array_join(F.slice(words, question_length + 1, answer_length), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria | None = None,
    index_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a benchmark item leaked into it.

    Matching ignores case and ASCII punctuation. Null texts, questions and answers are treated as
    empty, items without words never match, and items are deduplicated. The index is shipped to the
    executors to avoid shuffling the texts. If the items exceed ``index_bytes``, the index is
    sharded, and each shard has its own term statistics and its own pass over the corpus.

    Args:
        docs: The training documents.
        items: Benchmark items with ``item_id``, ``question`` and ``answer``.
        criteria: Leak detection settings.
        index_bytes: Approximate maximum size of the item text in one index shard.

    Returns:
        ``doc_id``, ``item_id``, and the best passage's ``score``, ``question_overlap`` and
        ``answer_overlap``. An overlap is null if that part of the item has no words.
    """
    criteria = criteria or LeakCriteria()
    items = items.select(col("item_id").cast("long"), "question", "answer").distinct()
    n_shards = max(
        1,
        math.ceil(items.agg(estimate_size_in_bytes(items)).first().size / index_bytes),
    )
    item_shard = pmod(xxhash64(*items.columns), lit(n_shards))

    def find_shard_leaks(shard: int) -> DataFrame:
        index = _BenchmarkIndex(items.filter(item_shard == shard).toArrow(), criteria)
        return materialize(
            map_texts(select_id_and_text(docs), index.leaks_in, _LEAK_SCHEMA)
        )

    return reduce(DataFrame.union, map(find_shard_leaks, range(n_shards)))


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, leaked ``item_ids`` and maximum scores per row of ``docs``.

    Rows with the same id, including a null id, get the same result.
    """
    metric_columns = ("score", "question_overlap", "answer_overlap")
    leaks_by_doc = leaks.groupBy(col("doc_id").alias("leaked_id")).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in metric_columns),
    )
    join_condition = col("doc_id").eqNullSafe(col("leaked_id"))
    return (
        docs.select("doc_id")
        .join(computed_lookup(leaks_by_doc), join_condition, "left")
        .select(
            "doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            *(zero_if_null(col(name)).alias(name) for name in metric_columns),
        )
    )


class _BenchmarkIndex:
    """A BM25 index of benchmark items, with word hashes of alternating questions and answers."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria) -> None:
        self._criteria = criteria
        self._ids = items["item_id"].combine_chunks()
        parts = [
            item[part] for item in items.to_pylist() for part in ("question", "answer")
        ]
        words, self._hashes = _hash_words(pa.array(parts, pa.string()))
        self._part_offsets = words.offsets
        lengths = np.diff(words.offsets[::2])
        self._index = BM25Index(self._hashes, lengths, criteria.min_score)
        self._stride = int(lengths.max(initial=criteria.stride_words))

    def leaks_in(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Query every passage in a batch and keep the best verified match per document and item."""
        words, hashes = _hash_words(docs["text"])
        stride_counts = -(-words.counts() // self._stride)
        doc_indices, passage_numbers = vectors.lengths_to_indices(
            np.maximum(stride_counts - 1, 1)
        )
        starts = words.offsets[doc_indices] + passage_numbers * self._stride
        ends = np.minimum(starts + 2 * self._stride, words.offsets[doc_indices + 1])

        terms = self._index.terms_of(hashes)
        in_vocab = np.flatnonzero(terms >= 0)
        term_starts = np.searchsorted(in_vocab, starts)
        term_ends = np.searchsorted(in_vocab, ends)
        candidates = self._index.search(
            np.repeat(np.arange(len(starts)), term_ends - term_starts),
            terms[in_vocab][vectors.expand_ranges(term_starts, term_ends)],
        )
        best_matches: dict[tuple[int, int], tuple] = {}
        for passage, item, score in zip(*candidates, strict=True):
            if overlaps := self._verified(
                item, hashes[starts[passage] : ends[passage]]
            ):
                pair = (doc_indices[passage], item)
                best_matches[pair] = max(best_matches.get(pair, ()), (score, *overlaps))

        doc_rows, item_rows = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        metrics = np.array(list(best_matches.values()), np.float64).reshape(-1, 3).T
        columns = [docs["doc_id"].take(doc_rows), self._ids.take(item_rows)]
        columns += [pa.array(values, mask=np.isnan(values)) for values in metrics]
        return pa.record_batch(
            columns, [field.split()[0] for field in _LEAK_SCHEMA.split(",")]
        )

    def _verified(self, item: int, passage: np.ndarray) -> list[float] | None:
        """Return the question and answer overlaps if they meet the leak criteria, else None."""
        start, answer_start, end = self._part_offsets[2 * item : 2 * item + 3]
        parts = self._hashes[start:answer_start], self._hashes[answer_start:end]
        overlaps = [
            _ngram_overlap(part, passage, self._criteria.gram_words) for part in parts
        ]
        n_matched_words = sum(
            len(part)
            for part, overlap in zip(parts, overlaps, strict=True)
            if overlap >= self._criteria.min_overlap
        )
        return (
            overlaps
            if n_matched_words >= min(self._criteria.min_words, end - start)
            else None
        )


def _hash_words(texts: pa.Array) -> tuple[TextRanges, np.ndarray]:
    lowercased = TextBuffer(pc.utf8_lower(texts))
    words = lowercased.words(_WORD_BYTES)
    return words, lowercased.hashes(words)


def _ngram_overlap(part: np.ndarray, passage: np.ndarray, gram_words: int) -> float:
    """Return the fraction of ``part`` covered by n-grams in ``passage``; NaN for an empty part."""
    if not len(part):
        return math.nan
    ngram_size = min(gram_words, len(part))

    def hash_ngrams(words: np.ndarray) -> np.ndarray:
        starts = np.arange(len(words) - ngram_size + 1)
        return vectors.RollingHash(words).of(starts, starts + ngram_size)

    match_starts = np.flatnonzero(np.isin(hash_ngrams(part), hash_ngrams(passage)))
    return float(
        vectors.coverage_mask(len(part), match_starts, match_starts + ngram_size).mean()
    )
