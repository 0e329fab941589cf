"""Pack tokenised documents into training batches with minimal padding.

Sequences are padded to the upper bound of their length bucket. The bounds are optimal for the
length distribution of the whole corpus, and each bucket is split into batches that fit a token
budget.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    rpad,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from callmetry.llm import vectors
from callmetry.llm.batches import (
    Batches,
    map_batches,
    iter_text_chunks,
    array_from_offsets,
)
from callmetry.llm.tables import select_id_and_text
from callmetry.llm.tokens import Vocabulary
from callmetry.operators.lookups import computed_lookup, get_shuffle_partitions
from callmetry.sources.scratch import materialize

_SEQUENCE_SCHEMA = "doc_id long, token_start long, n_tokens long, tokens binary"


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents and assign each sequence to a length bucket, batch and slot.

    A text longer than ``max_length`` tokens is split into several sequences, and a null or empty
    text produces none. Duplicate rows and null ids are packed like any other row. Within a bucket,
    sequences are randomly ordered by ``seed``, and every batch but the last is full. The result
    does not depend on how the input is partitioned.

    Returns:
        One row per sequence: ``doc_id``, ``token_start`` (its offset in the text), ``n_tokens``,
        ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` (both zero-based), and ``tokens``
        (its token ids, encoded as :meth:`Vocabulary.id_type` bytes).
    """
    if buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError("there must be a bucket, and 1 <= max_length <= token_budget")
    tokenize = partial(
        _tokenize_to_sequences, vocabulary=vocabulary, max_length=max_length
    )
    sort_hash = xxhash64("doc_id", "token_start", "tokens", lit(seed))
    tokenized = map_batches(select_id_and_text(docs), tokenize, _SEQUENCE_SCHEMA)
    sequences = materialize(tokenized.withColumn("draw", sort_hash))

    # Safe to collect: the histogram has at most max_length rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = find_optimal_bucket_bounds(histogram, buckets) or [max_length]
    batch_sizes = [token_budget // bound for bound in bounds]
    bucket_sizes = [
        sum(count for length, count in histogram.items() if low < length <= high)
        for low, high in pairwise([0, *bounds])
    ]
    batch_counts = (
        math.ceil(n / size) for n, size in zip(bucket_sizes, batch_sizes, strict=True)
    )
    first_batch_id = lit([0, *accumulate(batch_counts)])[col("bucket")]
    padded_length = lit(bounds)[col("bucket")].cast("long")
    batch_size = lit(batch_sizes)[col("bucket")]
    return _rank_within_buckets(sequences, bounds).select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        padded_length.alias("padded_length"),
        (first_batch_id + call_function("div", col("rank"), batch_size)).alias(
            "batch_id"
        ),
        (col("rank") % batch_size).alias("slot"),
        "tokens",
    )


def build_padded_batches(
    packed: DataFrame, vocabulary: Vocabulary, pad_id: int
) -> DataFrame:
    """Aggregate the output of :func:`pack_sequences` into one row per padded batch.

    ``tokens`` holds a matrix with a row of ``padded_length`` ids for each of ``doc_ids``, and
    ``lengths`` holds the unpadded length of each row. The token budget bounds the size of a batch.
    """
    pad_bytes = np.array(pad_id, vocabulary.id_type()).tobytes()
    row = rpad(
        "tokens", (col("padded_length") * len(pad_bytes)).cast("int"), lit(pad_bytes)
    )
    rows = collect_list(struct("slot", "doc_id", "n_tokens", row.alias("row")))
    batches = packed.groupBy("batch_id", "padded_length").agg(
        sort_array(rows).alias("all")
    )
    return batches.select(
        "batch_id",
        "padded_length",
        col("all.doc_id").alias("doc_ids"),
        col("all.n_tokens").alias("lengths"),
        aggregate("all.row", lit(b""), lambda acc, x: concat(acc, x)).alias("tokens"),
    )


def find_optimal_bucket_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bounds that minimise padding for a length histogram.

    Uses dynamic programming: ``costs[j]`` is the minimum padded token count for the ``j`` shortest
    lengths, and each iteration allows one more bucket.
    """
    lengths = sorted(histogram)
    bounds = np.array([0, *lengths], np.int64)
    cum_counts = vectors.lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    costs, splits = bounds * cum_counts, []
    for _ in range(min(buckets, len(lengths)) - 1):
        costs, split = _solve_next_bucket(costs, bounds, cum_counts)
        splits.append(split)
    ends = [len(lengths)]
    for split in reversed(splits):
        ends.append(split[ends[-1]])
    return sorted({int(bounds[end]) for end in ends if end})


def _solve_next_bucket(
    prev_costs: np.ndarray, bounds: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum costs with one more bucket, and the last bucket's start for each end.

    The optimal start is non-decreasing in the end index, so divide and conquer applies: solving
    the midpoint halves the search space.
    """
    min_costs = np.zeros_like(prev_costs)
    split = np.zeros_like(prev_costs)
    stack = [(1, len(prev_costs) - 1, 0, len(prev_costs) - 1)]
    while stack:
        min_end, max_end, min_start, max_start = stack.pop()
        if min_end <= max_end:
            end = (min_end + max_end) // 2
            starts = slice(min_start, min(max_start + 1, end))
            costs = prev_costs[starts] + bounds[end] * (
                cum_counts[end] - cum_counts[starts]
            )
            start = min_start + int(costs.argmin())
            min_costs[end], split[end] = costs[start - min_start], start
            stack += [
                (min_end, end - 1, min_start, start),
                (end + 1, max_end, start, max_start),
            ]
    return min_costs, split


def _rank_within_buckets(sequences: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Add each sequence's ``bucket`` and its ``rank`` within it, shuffling the tokens only once.

    One bucket may hold most of the corpus, so to avoid skew each is split into sub-partitions
    (``lane``) by the leading bits of the sort hash (``draw``). Rows are numbered within each
    sub-partition, then offset by the row count of the preceding sub-partitions.
    """
    prefix_bits = (4 * get_shuffle_partitions(sequences)).bit_length()
    bucketed = sequences.withColumns(
        {
            "bucket": F.size(
                F.filter(lit(bounds), lambda bound: bound < col("n_tokens"))
            ),
            "lane": shiftright("draw", 64 - prefix_bits),
        }
    )
    keys = ["bucket", "lane"]
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane")) - col(
        "count"
    )
    offsets = computed_lookup(
        bucketed.groupBy(*keys).count().select(*keys, offset.alias("before"))
    )
    local_rank = row_number().over(
        Window.partitionBy(*keys).orderBy("draw", "doc_id", "token_start")
    )
    return bucketed.join(offsets, keys).withColumn(
        "rank", col("before") + local_rank - 1
    )


def _tokenize_to_sequences(
    batches: Batches, vocabulary: Vocabulary, max_length: int
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.encoder()
    id_type = vocabulary.id_type()
    for docs in iter_text_chunks(batches):
        encoded = encode(docs["text"])
        token_counts = pc.binary_length(encoded).to_numpy() // id_type.itemsize
        doc_offsets = vectors.lengths_to_offsets(token_counts)
        doc_idx, seq_idx = vectors.lengths_to_indices(-(-token_counts // max_length))
        seq_offsets = np.append(
            doc_offsets[doc_idx] + seq_idx * max_length, doc_offsets[-1]
        )
        token_ids = np.frombuffer(encoded.buffers()[2] or b"", id_type, doc_offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "token_start": seq_idx * max_length,
                "n_tokens": np.diff(seq_offsets),
                "tokens": array_from_offsets(token_ids, seq_offsets, pa.binary()),
            }
        )
