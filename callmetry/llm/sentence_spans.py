"""Deduplicate passages across the corpus by removing repeated spans of consecutive sentences."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct

from callmetry.llm import vectors
from callmetry.llm.batches import map_texts, array_from_offsets
from callmetry.llm.joins import ROW_COUNT_COLUMN, salted_join
from callmetry.llm.tables import select_id_and_text
from callmetry.llm.texts import TextRanges, TextBuffer, byte_class
from callmetry.sources.scratch import materialize

_SENTENCE_TERMINATORS = byte_class(b".!?")
_CLOSING_PUNCTUATION = byte_class(b"\"')]")

# A 96-bit key keeps hash collisions unlikely among 10**13 spans.
_SPAN_KEY = ["hash", "check"]
_SPAN_SCHEMA = "doc_id long, hash long, check int, first int, end int, again boolean"
_CLEANED_SCHEMA = "doc_id long, text string, n_sentences long, n_removed_sentences long, n_removed_chars long"


@dataclass(frozen=True)
class SpanSize:
    """Size thresholds that a span of sentences must meet to count as a duplicate.

    Attributes:
        sentences: The target number of sentences in a span.
        min_words: A span is extended with more sentences until it has this many words, as a few
            very short sentences may recur by chance.
        enough_words: A span with this many words is complete even with fewer sentences, so that
            passages of one or two long sentences are also detected.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 25

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )


def remove_repeated_spans(docs: DataFrame, size: SpanSize | None = None) -> DataFrame:
    """Remove every sentence covered by a span that duplicates an earlier one in the corpus.

    A sentence ends at the end of a line, or at a word ending in ``.``, ``!`` or ``?``, optionally
    followed by a closing quote or bracket. Each sentence anchors one forward and one backward
    span. Spans are compared by their words, ignoring whitespace and ASCII case. The first
    occurrence, by ``doc_id`` and then by position, is kept. Only whole sentences are compared, so
    repetition inside one long sentence is not removed.

    Each input row produces one output row. Null and empty texts are unchanged, and a fully
    duplicated text becomes empty. Rows that share an id are treated as copies of one document and
    are not deduplicated against each other. Rows with a null id are excluded from matching and
    pass through unchanged.

    Returns:
        ``doc_id``, the remaining ``text``, ``n_sentences`` before the removal,
        ``n_removed_sentences`` and ``n_removed_chars``.
    """
    docs = select_id_and_text(docs)
    hash_spans = partial(_hash_spans, size=size or SpanSize())
    spans = materialize(
        map_texts(docs.filter(col("doc_id").isNotNull()), hash_spans, _SPAN_SCHEMA)
    )

    # Duplicates within a document are already flagged, so they can skip this shuffle.
    distinct_per_doc = spans.filter(~col("again")).drop("again")
    shared_spans = materialize(
        distinct_per_doc.groupBy(*_SPAN_KEY)
        .agg(F.min("doc_id").alias("first_doc_id"), count("*").alias(ROW_COUNT_COLUMN))
        .filter(col(ROW_COUNT_COLUMN) > 1)
    )
    cross_doc_dups = salted_join(distinct_per_doc, shared_spans, _SPAN_KEY).filter(
        "doc_id > first_doc_id"
    )
    span_cols = ["doc_id", struct("first", "end").alias("span")]
    duplicates = cross_doc_dups.select(*span_cols).union(
        spans.filter("again").select(*span_cols)
    )
    dups_by_doc = duplicates.groupBy("doc_id").agg(collect_set("span").alias("spans"))
    return map_texts(
        docs.join(dups_by_doc, "doc_id", "left"), _remove_spans, _CLEANED_SCHEMA
    )


def _split_sentences(texts: TextBuffer, words: TextRanges) -> TextRanges:
    """Split texts into sentences, returned as ranges of word indices."""
    last_byte = texts.data[words.ends - 1]
    prev_byte = texts.data[np.maximum(words.ends - 2, words.starts)]
    is_end = (
        _SENTENCE_TERMINATORS[last_byte]
        | (_CLOSING_PUNCTUATION[last_byte] & _SENTENCE_TERMINATORS[prev_byte])
        | _is_line_start(texts, words)[1:]
    )
    ends = np.flatnonzero(is_end) + 1
    starts = np.append(0, ends)[:-1]
    return TextRanges(starts, ends, np.searchsorted(starts, words.offsets))


def _is_line_start(texts: TextBuffer, words: TextRanges) -> np.ndarray:
    """Return a mask of the words that start a line, plus a true end-of-batch sentinel."""
    mask = np.zeros(len(words.starts) + 1, bool)
    mask[np.append(0, np.searchsorted(words.starts, texts.lines().ends))] = True
    return mask


def _build_spans(
    sentences: TextRanges, size: SpanSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct spans as sorted ranges of sentence indices."""
    bounds = np.append(0, sentences.ends)
    doc_idx = sentences.owners()
    sentence_idx = np.arange(len(doc_idx))
    word_limits = (size.min_words, size.enough_words)

    shortest, longest = (
        np.searchsorted(bounds, sentences.starts + n) for n in word_limits
    )
    ends = np.clip(sentence_idx + size.sentences, shortest, longest)
    forward_spans = (sentence_idx * len(bounds) + ends)[
        ends <= sentences.offsets[doc_idx + 1]
    ]

    shortest, longest = (
        np.searchsorted(bounds, sentences.ends - n, "right") - 1 for n in word_limits
    )
    starts = np.clip(sentence_idx + 1 - size.sentences, longest, shortest)
    backward_spans = (starts * len(bounds) + sentence_idx + 1)[
        starts >= sentences.offsets[doc_idx]
    ]
    return np.divmod(
        vectors.sorted_distinct(np.append(forward_spans, backward_spans)), len(bounds)
    )


def _hash_spans(docs: pa.RecordBatch, size: SpanSize) -> pa.RecordBatch:
    texts = TextBuffer(docs["text"], lower=True)
    words = texts.words()
    sentences = _split_sentences(texts, words)
    starts, ends = _build_spans(sentences, size)
    doc_idx = sentences.owners()[starts]
    word_hashes = texts.hashes(words)
    hashes, check_hashes = (
        vectors.RollingHash(values).of(
            sentences.starts[starts], sentences.ends[ends - 1]
        )
        for values in (word_hashes, vectors.splitmix64(word_hashes))
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "hash": hashes.view(np.int64),
            "check": check_hashes.astype(np.int32),
            "first": (starts - sentences.offsets[doc_idx]).astype(np.int32),
            "end": (ends - sentences.offsets[doc_idx]).astype(np.int32),
            "again": vectors.is_duplicate_in_list(hashes, doc_idx),
        }
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBuffer(docs["text"])
    words = texts.words()
    sentences = _split_sentences(texts, words)
    spans = docs["spans"].flatten()
    doc_idx = pc.list_parent_indices(docs["spans"]).to_numpy()
    starts, ends = (
        sentences.offsets[doc_idx]
        + np.minimum(spans.field(name).to_numpy(), sentences.counts()[doc_idx])
        for name in ("first", "end")
    )
    is_removed = vectors.coverage_mask(len(sentences.starts), starts, ends)

    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[
        vectors.expand_ranges(
            *_get_removed_byte_ranges(texts, words, sentences, is_removed)
        )
    ] = False
    keep_mask[texts.offsets[1:] - 1] = False
    offsets = vectors.lengths_to_offsets(vectors.list_sums(keep_mask, texts.offsets))
    cleaned = array_from_offsets(texts.data[keep_mask], offsets, pa.string())
    n_removed_chars = pc.subtract(
        pc.utf8_length(docs["text"]).fill_null(0), pc.utf8_length(cleaned)
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "text": pc.if_else(docs["text"].is_valid(), cleaned, None),
            "n_sentences": sentences.counts(),
            "n_removed_sentences": vectors.list_sums(is_removed, sentences.offsets),
            "n_removed_chars": n_removed_chars.cast(pa.int64()),
        }
    )


def _get_removed_byte_ranges(
    texts: TextBuffer, words: TextRanges, sentences: TextRanges, is_removed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range of each run of consecutive removed sentences.

    A run that starts a line includes its trailing whitespace, and any other run includes its
    leading whitespace, so the remaining lines are not merged.
    """
    doc_idx = sentences.owners()
    runs = vectors.run_offsets(2 * doc_idx + is_removed)
    first_idx = runs[:-1][is_removed[runs[:-1]]]
    last_idx = runs[1:][is_removed[runs[:-1]]] - 1
    first_word = sentences.starts[first_idx]
    next_word = sentences.ends[last_idx]
    text_end = texts.offsets[doc_idx[first_idx] + 1] - 1
    next_start = np.minimum(
        np.append(words.starts, len(texts.data))[next_word], text_end
    )
    starts_line = _is_line_start(texts, words)[first_word]
    return (
        np.where(starts_line, words.starts[first_word], words.ends[first_word - 1]),
        np.where(starts_line, next_start, words.ends[next_word - 1]),
    )
