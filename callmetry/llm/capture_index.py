"""A two-level index from URL keys to capture locations.

Key-entry lines are globally sorted and written as *shards* of independently compressed blocks.
Each shard has a sparse index, its *directory*, with one line per block. A lookup binary-searches
the directory and then reads only the byte ranges of the matching blocks.
"""

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from callmetry.llm.batches import Batches, rows_to_batches, batches_to_rows
from callmetry.llm.task_files import SharedFolder
from callmetry.llm.warc_records import GZIP_WBITS
from callmetry.sources.warehouse import Warehouse

LINES_PER_BLOCK = 3000

_SHARD_SCHEMA = "first_key string, last_key string, blocks string, directory string"


def write_index(
    entries: DataFrame, archive: Warehouse, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write an index of ``key`` and ``entry`` rows.

    Keys must not contain whitespace, and entries must not contain line breaks. A key's entries may
    span any number of blocks and shards. The shard manifest is committed last, so readers never
    see a partial index.
    """
    lines = entries.select("key", "entry")
    sorted_lines = lines.repartitionByRange("key", "entry").sortWithinPartitions(
        "key", "entry"
    )
    uri = archive.location("index").uri()
    write = partial(_write_shard, uri=uri, lines_per_block=lines_per_block)
    archive.overwrite("shards", sorted_lines.mapInArrow(write, _SHARD_SCHEMA))


def look_up(keys: DataFrame, archive: Warehouse) -> DataFrame:
    """Return the indexed ``key`` and ``entry`` rows for the distinct keys in ``keys``.

    Keys are routed using the shard manifest, which has one row per task that wrote the index. They
    are then sorted so that a task reads each required directory and block only once.
    """
    manifest = archive.spark.read.schema(_SHARD_SCHEMA).parquet(archive.path("shards"))
    shards = sorted(map(tuple, manifest.collect()))
    routes = (
        keys.select("key")
        .distinct()
        .mapInArrow(
            partial(_route_keys_to_shards, shards=shards), "shard long, key string"
        )
    )
    sorted_routes = routes.repartitionByRange("shard", "key").sortWithinPartitions(
        "shard", "key"
    )
    search = partial(_search_shards, uri=archive.location("index").uri(), shards=shards)
    return sorted_routes.mapInArrow(search, "key string, entry string")


def _write_shard(
    batches: Batches, uri: str, lines_per_block: int
) -> Iterator[pa.RecordBatch]:
    folder = SharedFolder(uri)
    lines = batches_to_rows(batches)
    directory: list[tuple[str, str, int, int]] = []

    def compress_blocks(block: list[tuple]) -> Iterator[bytes]:
        offset = 0
        while block:
            gzip_member = zlib.compress(_serialize_rows(block), wbits=GZIP_WBITS)
            directory.append((block[0][0], block[-1][0], offset, len(gzip_member)))
            offset += len(gzip_member)
            yield gzip_member
            block = list(islice(lines, lines_per_block))

    if first_block := list(islice(lines, lines_per_block)):
        blocks_name = folder.add(compress_blocks(first_block), ".cdx.gz")
        directory_name = folder.add([_serialize_rows(directory)], ".idx")
        shard = directory[0][0], directory[-1][1], blocks_name, directory_name
        yield from rows_to_batches([shard], [pa.string()] * 4)


def _route_keys_to_shards(
    batches: Batches, shards: Sequence[tuple]
) -> Iterator[pa.RecordBatch]:
    routes = (
        (shard, key)
        for (key,) in batches_to_rows(batches)
        for shard in _find_candidate_ranges(shards, key)
    )
    return rows_to_batches(routes, [pa.int64(), pa.string()])


def _search_shards(
    batches: Batches, uri: str, shards: Sequence[tuple]
) -> Iterator[pa.RecordBatch]:
    folder = SharedFolder(uri)
    for shard, routes in groupby(batches_to_rows(batches), itemgetter(0)):
        matches = _search_shard(folder, *shards[shard][2:], (key for _, key in routes))
        yield from rows_to_batches(matches, [pa.string()] * 2)


def _search_shard(
    folder: SharedFolder,
    blocks_name: str,
    directory_name: str,
    sorted_keys: Iterable[str],
) -> Iterator[list[str]]:
    with folder.open(directory_name) as file:
        directory = _deserialize_rows(file.read(), 4)
    get_key = itemgetter(0)
    cached_block = None
    lines = []
    with folder.open(blocks_name) as file:
        for key in sorted_keys:
            for block in _find_candidate_ranges(directory, key):
                if block != cached_block:
                    offset, length = map(int, directory[block][2:])
                    lines = _deserialize_rows(
                        zlib.decompress(file.read_at(length, offset), GZIP_WBITS), 2
                    )
                    cached_block = block
                start = bisect_left(lines, key, key=get_key)
                yield from lines[start : bisect_right(lines, key, start, key=get_key)]


def _find_candidate_ranges(ranges: Sequence[Sequence], key: str) -> range:
    """Return indices of the sorted ``(first_key, last_key, ...)`` ranges that cover ``key``."""
    return range(
        bisect_left(ranges, key, key=itemgetter(1)),
        bisect_right(ranges, key, key=itemgetter(0)),
    )


def _serialize_rows(rows: Iterable[tuple]) -> bytes:
    return "".join(" ".join(map(str, row)) + "\n" for row in rows).encode()


def _deserialize_rows(data: bytes, n_columns: int) -> list[list[str]]:
    return [line.split(" ", n_columns - 1) for line in data.decode().split("\n")[:-1]]
