"""Rebatch a task's Arrow data to bound memory use without splitting rows or groups."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from callmetry.llm import vectors

# Text is processed in chunks of about this size to bound memory use per task.
CHUNK_BYTES = 2**19

_ROWS_PER_CONVERSION = 128
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def iter_text_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = vectors.lengths_to_offsets(lengths)[:-1] // CHUNK_BYTES
        for start, end in pairwise(vectors.run_offsets(chunk_ids)):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, setting a small batch size on the session unless one is configured.

    A task holds several copies of a batch outside the JVM heap. At Spark's default batch size,
    these exceed the typical executor memory overhead.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame with a ``text`` column, without a shuffle."""
    return map_batches(df, lambda batches: map(func, iter_text_chunks(batches)), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    min_rows: int = 1,
) -> DataFrame:
    """Repartition by an integer key and apply ``func`` to batches of complete, contiguous groups.

    Unlike ``applyInArrow``, this passes many small groups per call, totalling at least
    ``min_rows`` rows if enough remain in the partition. The caller must bound the group size.
    """
    partitioned = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        partitioned,
        lambda batches: map(func, _rebatch_by_group(batches, key, min_rows)),
        schema,
    )


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples, converting a small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CONVERSION):
            columns = batch.slice(start, _ROWS_PER_CONVERSION).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def rows_to_batches(
    rows: Iterable[Sequence], types: Sequence[pa.DataType]
) -> Iterator[pa.RecordBatch]:
    """Convert rows to small batches of the given types. Spark matches the columns by position."""
    rows = iter(rows)
    names = list(map(str, range(len(types))))
    while chunk := list(_take_chunk(rows)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk, strict=True), types)), names
        )


def array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a flat array and element offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _take_chunk(rows: Iterator[Sequence]) -> Iterator[Sequence]:
    size_bytes = 0
    for row in rows:
        yield row
        size_bytes += sum(map(sys.getsizeof, row))
        if size_bytes >= CHUNK_BYTES:
            return


def _rebatch_by_group(
    batches: Batches, key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start and sum(map(len, buffer)) + last_group_start >= min_rows:
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = [batch.slice(last_group_start)]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
