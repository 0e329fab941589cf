"""Store pages in WARC files with a capture index, and retrieve them by URL.

An archive is a directory containing the WARC files in ``warc``, the index blocks and block
directories in ``index``, and the ``shards`` table, whose presence marks the archive as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, sha2, struct, to_json, when

from callmetry.functions.nulls import zero_if_null
from callmetry.llm import capture_index, urls, warc_records
from callmetry.llm.batches import Batches, rows_to_batches, batches_to_rows
from callmetry.llm.expressions import empty_if_null
from callmetry.llm.joins import ROW_COUNT_COLUMN, salted_join
from callmetry.llm.task_files import SharedFolder
from callmetry.llm.warc_records import PageRef
from callmetry.operators.lookups import computed_lookup
from callmetry.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from callmetry.sources.warehouse import Warehouse

_READ_BYTES_PER_TASK = 32 * 2**20

_LOCATION_SCHEMA = "file string, offset long, length long"
_WRITTEN_RECORD_SCHEMA = f"url string, content string, is_original boolean, is_revisit boolean, {_LOCATION_SCHEMA}"
_INDEX_ENTRY_SCHEMA = (
    f"url string, {_LOCATION_SCHEMA}, original struct<{_LOCATION_SCHEMA}>"
)
_CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string,"
    " payload binary"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for writing an archive.

    Attributes:
        min_revisit_bytes: Smaller payloads are stored in full instead of being deduplicated.
        max_file_bytes: A WARC file is closed once it reaches this size.
        compression_level: Gzip level, from 1 (fastest) to 9.
        lines_per_block: Number of captures per compressed index block.
    """

    min_revisit_bytes: int = 0
    max_file_bytes: int = 2**30
    compression_level: int = 4
    lines_per_block: int = capture_index.LINES_PER_BLOCK


@scratch_scope()
def write_archive(
    pages: DataFrame,
    archive: Warehouse,
    layout: ArchiveLayout | None = None,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` to a new archive, and index it by URL.

    The payload is ``html`` encoded as UTF-8, or empty if null. Among pages with identical
    payloads, the one with the smallest ``page_id`` is written as a response and the others as
    revisits. Rows that share the smallest id and rows with a null id are also responses.
    ``captured_at`` defaults to the current time.
    """
    if archive.location("shards/_SUCCESS").exists():
        raise FileExistsError(f"{archive.root} already holds an archive")
    layout = layout or ArchiveLayout()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_records, uri=archive.location("warc").uri(), layout=layout, date=date
    )
    pages_with_originals = _with_originals(pages, layout.min_revisit_bytes)
    written = materialize(
        pages_with_originals.mapInArrow(write, _WRITTEN_RECORD_SCHEMA)
    )

    # A revisit's index entry also stores the location of its payload, to avoid a second lookup.
    location = struct("file", "offset", "length")
    originals = materialize(
        written.filter("is_original OR is_revisit")
        .groupBy("content")
        .agg(
            F.min(when(col("is_original"), location)).alias("original"),
            count("*").alias(ROW_COUNT_COLUMN),
        )
    )
    captures = salted_join(
        written.filter("is_revisit"), originals, ["content"]
    ).unionByName(written.filter("NOT is_revisit"), allowMissingColumns=True)
    entries = captures.select(
        urls.reversed_host_key(col("url")).alias("key"),
        to_json(struct("url", "file", "offset", "length", "original")).alias("entry"),
    )
    capture_index.write_index(entries, archive, layout.lines_per_block)


def fetch_captures(requested_urls: DataFrame, archive: Warehouse) -> DataFrame:
    """Return one row per capture whose canonical URL matches a ``url`` in ``requested_urls``.

    Only the byte ranges of matching records are read. A null URL matches pages that had no usable
    URL, and an unknown URL matches nothing. A payload digest mismatch fails the job.

    Returns:
        ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's ``page_id`` for a
        revisit), ``payload_digest`` and the full ``payload``, including for revisits.
    """
    keys = requested_urls.select(urls.reversed_host_key(col("url")).alias("key"))
    entries = capture_index.look_up(keys, archive).select(
        from_json("entry", _INDEX_ENTRY_SCHEMA).alias("at")
    )
    total_bytes_expr = zero_if_null(
        F.sum(col("length") + zero_if_null("original.length"))
    )
    locations, total_bytes = materialize_with_metric(
        entries.select("at.*"), total_bytes_expr
    )
    # Spark would size partitions by these small index rows, not by the records they point to.
    num_partitions = max(
        archive.spark.sparkContext.defaultParallelism,
        total_bytes // _READ_BYTES_PER_TASK,
    )
    sort_cols = ["file", "offset"]
    ordered = locations.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return ordered.mapInArrow(
        partial(_read_records, uri=archive.location("warc").uri()), _CAPTURE_SCHEMA
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the original page's id and URL to pages with duplicate payloads, matched by digest."""
    payload = empty_if_null("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    is_eligible = col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    digests = materialize(pages.filter(is_eligible).drop("payload"))
    duplicate_groups = materialize(
        digests.groupBy("content")
        .agg(
            F.min(struct("page_id", "url")).alias("first"),
            count("*").alias(ROW_COUNT_COLUMN),
        )
        .filter(col(ROW_COUNT_COLUMN) > 1)
    )
    originals = salted_join(
        digests.drop("url"), duplicate_groups, ["content"]
    ).selectExpr(
        "page_id", "content", "first.page_id AS first_id", "first.url AS first_url"
    )
    joined = pages.join(
        computed_lookup(originals.distinct()), ["page_id", "content"], "left"
    )
    return joined.select(
        "page_id", "url", "payload", "content", "first_id", "first_url"
    )


def _write_records(
    batches: Batches, uri: str, layout: ArchiveLayout, date: str
) -> Iterator[pa.RecordBatch]:
    folder = SharedFolder(uri)
    pages = batches_to_rows(batches)

    def encode_next_file(first_page: tuple, written: list[tuple]) -> Iterator[bytes]:
        offset = 0
        for page_id, url, payload, digest, first_id, first_url in chain(
            [first_page], pages
        ):
            is_revisit = first_id not in (None, page_id)
            is_original = first_id is not None and not is_revisit
            original = PageRef(first_id, first_url) if is_revisit else None
            page = PageRef(page_id, url)
            gzip_member = warc_records.encode(
                page, payload, date, original, layout.compression_level
            )
            written.append(
                (url, digest, is_original, is_revisit, offset, len(gzip_member))
            )
            yield gzip_member
            offset += len(gzip_member)
            if offset >= layout.max_file_bytes:
                return

    types = [
        pa.string(),
        pa.string(),
        pa.bool_(),
        pa.bool_(),
        pa.string(),
        pa.int64(),
        pa.int64(),
    ]
    for page in pages:
        records: list[tuple] = []
        file_name = folder.add(encode_next_file(page, records), ".warc.gz")
        yield from rows_to_batches(
            ((*row[:4], file_name, *row[4:]) for row in records), types
        )


def _read_records(batches: Batches, uri: str) -> Iterator[pa.RecordBatch]:
    folder = SharedFolder(uri)

    def read_payload(file: str, offset: int, length: int) -> bytes:
        with folder.open(file) as handle:
            return warc_records.decode(handle.read_at(length, offset)).body

    def iter_captures() -> Iterator[tuple]:
        for file_name, locations in groupby(batches_to_rows(batches), itemgetter(1)):
            with folder.open(file_name) as handle:
                for url, _, offset, length, original in locations:
                    record = warc_records.decode(handle.read_at(length, offset))
                    payload = read_payload(**original) if original else record.body
                    digest = warc_records.payload_digest(payload)
                    if record.fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                        raise ValueError(
                            f"the record at {offset} of {file_name} has a wrong payload"
                        )
                    page_id, refers_to = map(
                        record.number, ("Page-ID", "Refers-To-Page-ID")
                    )
                    yield page_id, url, record.fields[
                        "WARC-Type"
                    ], refers_to, digest, payload

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    return rows_to_batches(iter_captures(), types)
