"""Select documents similar to a target corpus using importance resampling.

The target and raw corpora are each modelled as a distribution over hashed n-grams. A document's
weight is its likelihood ratio under the two models, and Gumbel top-k samples documents in
proportion to their weights (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from callmetry.llm import vectors
from callmetry.llm.batches import Batches, map_batches, map_texts, iter_text_chunks
from callmetry.llm.tables import select_id_and_text
from callmetry.llm.texts import TextBuffer
from callmetry.operators.lookups import computed_lookup
from callmetry.operators.scans import running_sum, scan, with_even_blocks
from callmetry.sources.scratch import materialize

# Word shapes preserve punctuation and map letters and digits to their character class.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
_SHAPE_OF_BYTE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_SHAPE_OF_BYTE[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPE_OF_BYTE[list(string.digits.encode())] = ord("0")

# Calibration bins asinh(log_weight) into bands of width 1/20, which limits the histogram to about
# a thousand bands.
_BANDS_PER_UNIT = 20


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 2**15, prior: float = 20.0
) -> np.ndarray:
    """Estimate log P(bucket | target) - log P(bucket | raw) for each n-gram hash bucket.

    Both models count every n-gram in their corpus. Each is smoothed with the same proportion of
    the uniform distribution, equivalent to ``prior`` target n-grams per bucket, to limit the
    influence of sparse buckets. If either corpus has no words, all log ratios are 0.
    """
    target_counts, raw_counts = (
        _count_ngrams_by_bucket(docs, n_buckets) for docs in (target, raw)
    )
    if not raw_counts.any():
        return np.zeros(n_buckets)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log(target_counts + prior) - np.log(expected_counts + prior)


def compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and ``log_weight`` for each row. Texts without words get a null weight."""
    compute_weights = partial(_compute_batch_log_weights, log_ratios=log_ratios)
    return map_texts(
        select_id_and_text(docs), compute_weights, "doc_id long, log_weight double"
    )


def resample(weights: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Take a weighted sample of ``size`` rows without replacement using Gumbel top-k.

    The noise is derived from ``doc_id`` and ``seed``, so task retries are deterministic. Ties go to
    the smaller id, and duplicate rows are ranked separately. Null-weight rows are never selected.

    Returns:
        Every row, with its one-based ``draw_rank`` and a ``kept`` flag.
    """
    key = col("log_weight") - log(-log(_seeded_uniform(lit(seed))))
    keyed = weights.select(
        "doc_id", "log_weight", coalesce(-key, lit(np.inf)).alias("order")
    )
    order = ["order", "doc_id"]
    ranked = scan(
        with_even_blocks(keyed, [], order), [], order, draw_rank=running_sum(lit(1))
    )
    is_selected = (col("draw_rank") <= size) & col("log_weight").isNotNull()
    return ranked.select("doc_id", "log_weight", "draw_rank", is_selected.alias("kept"))


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_labels: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus using documents labelled as good as the target; see :func:`resample`.

    Args:
        docs: The raw corpus. Null and empty texts are never selected.
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored, and
            a document with multiple labels gets the lowest. If there are no good documents,
            all weights are equal.
        size: Number of documents to sample. Defaults to the number above the weight threshold
            that best separates good and bad labels, or to all if either class is missing.
        max_labels: Maximum number of labelled documents, sampled by id hash, used to fit the
            target model and calibrate the default size.
        seed: Random seed for resampling.
    """
    docs = select_id_and_text(docs)
    sample = computed_lookup(_sample_labels(labels, max_labels))
    target = docs.join(sample.filter("good"), "doc_id", "left_semi")
    weights = materialize(compute_log_weights(docs, fit_log_ratios(target, docs)))
    return resample(
        weights, _calibrate_sample_size(weights, sample) if size is None else size, seed
    )


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample labels as ``doc_id`` and ``good``, downsampling first to keep the limit cheap."""
    non_null = labels.select("doc_id", "quality").dropna()
    uniform = _seeded_uniform(lit("label"))
    downsampled = non_null.filter(uniform < max_labels / max(1, non_null.count()))
    doc_labels = downsampled.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    return doc_labels.orderBy(uniform).limit(max_labels)


def _seeded_uniform(seed: Column) -> Column:
    """Return a deterministic uniform value in the open interval (0, 1) per ``doc_id`` and seed."""
    return (shiftrightunsigned(xxhash64("doc_id", seed), 12) + 0.5) / 2.0**52


def _calibrate_sample_size(weights: DataFrame, labels: DataFrame) -> int:
    band = floor(asinh("log_weight") * _BANDS_PER_UNIT).alias("band")
    histogram = (
        weights.filter(col("log_weight").isNotNull())
        .join(labels, "doc_id", "left")
        .groupBy(band)
        .agg(count("*"), count_if("good"), count_if(~col("good")))
    )
    bands, n_rows, n_good, n_bad = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 4).T
    )
    if not (n_good.any() and n_bad.any()):
        return int(n_rows.sum())
    # Use the median of the optimal thresholds to leave a margin on both sides.
    cutoffs = np.searchsorted(bands, np.arange(bands[0], bands[-1] + 1))
    errors = vectors.lengths_to_offsets(n_good - n_bad)[cutoffs]
    best_cutoffs = cutoffs[errors == errors.min()]
    return int(n_rows[best_cutoffs[len(best_cutoffs) // 2] :].sum())


def _count_ngrams_by_bucket(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            for bucket_ids, _ in _hash_ngrams(TextBuffer(chunk["text"]), n_buckets):
                counts += np.bincount(bucket_ids, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_batches(
        docs.select("text"), count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _compute_batch_log_weights(
    docs: pa.RecordBatch, log_ratios: np.ndarray
) -> pa.RecordBatch:
    weights = np.zeros(len(docs))
    has_words = np.zeros(len(docs), bool)
    for bucket_ids, doc_indices in _hash_ngrams(
        TextBuffer(docs["text"]), len(log_ratios)
    ):
        weights += np.bincount(doc_indices, log_ratios[bucket_ids], len(docs))
        has_words[doc_indices] = True
    log_weights = pa.array(weights, mask=~has_words)
    return pa.record_batch({"doc_id": docs["doc_id"], "log_weight": log_weights})


def _hash_ngrams(
    texts: TextBuffer, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and document indices for unigrams and bigrams of words and word shapes.

    A shape encodes a word's first and last character classes and whether it repeats the previous
    word. Shapes help a model fitted on a small target generalize to unseen words and languages.
    """
    words = texts.words()
    hashes = texts.hashes(words)
    doc_indices = words.owners()
    pairs = words.windows(2)
    first, last = (
        _SHAPE_OF_BYTE[texts.data[pos]] for pos in (words.starts, words.ends - 1)
    )
    shapes = first << np.uint64(9) | last << np.uint64(1)
    shapes[pairs + 1] |= hashes[pairs] == hashes[pairs + 1]
    for tokens in (hashes, vectors.splitmix64(shapes)):
        bigrams = vectors.splitmix64(
            tokens[pairs] * vectors.HASH_MULTIPLIER + tokens[pairs + 1]
        )
        for ngrams, ngram_doc_indices in (
            (tokens, doc_indices),
            (bigrams, doc_indices[pairs]),
        ):
            bucket_ids = (ngrams >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(
                32
            )
            yield bucket_ids.view(np.int64), ngram_doc_indices
