"""Tests that pages round-trip byte for byte through a WARC archive using indexed range reads."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest

from callmetry.llm import queries
from callmetry.llm.task_files import SharedFolder
from callmetry.llm.web_archive import ArchiveLayout, fetch_captures, write_archive
from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(max_file_bytes=4000, lines_per_block=3)


def read_record_headers(archive_dir):
    """Yield the header fields of each WARC record, scanning sequentially without the index."""
    for file in Path(archive_dir).glob("warc/*.warc.gz"):
        with gzip.open(file) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                lines = iter(stream.readline, b"\r\n")
                fields = dict(
                    line.decode().rstrip("\r\n").split(": ", 1) for line in lines
                )
                assert stream.read(int(fields["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
                yield fields


def test_round_trip_with_revisits_skewed_urls_and_edge_cases(
    make, warehouse, as_on_a_cluster
):
    urls = [
        None,
        "",
        "no scheme",
        "http://é.example/a b\r\nWARC-Type: x",
        "http://hot.example/",
    ]
    payloads = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n"]
    pages = [(n, urls[n % 5], payloads[n % 10]) for n in range(100)]
    pages += [
        (n, f"http://s{n % 7}.example/{n}", f"<p>{n % 3 and n}</p>")
        for n in range(100, 250)
    ]
    pages_df = with_conflicting_columns(make.frame(PAGES_SCHEMA, pages))
    write_archive(pages_df, warehouse, SMALL_LAYOUT)

    expected, first_id_by_payload = [], {}
    for page_id, url, html in pages:
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, url, *type_and_ref, digest, payload))
    assert rows(fetch_captures(pages_df, warehouse)) == expected

    records = {
        fields["WARC-Record-ID"]: fields
        for fields in read_record_headers(warehouse.root)
    }
    assert len(records) == len(pages)
    for fields in records.values():
        original = records[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]


def test_lookup_reads_only_matching_index_block(make, warehouse):
    pages_df = make.frame(
        PAGES_SCHEMA,
        [(n, f"http://example.com/{n:02}", f"page {n}") for n in range(30)],
    )
    write_archive(pages_df, warehouse, SMALL_LAYOUT)
    # Deliberately corrupt the last index block.
    (index_file,) = Path(warehouse.root).glob("index/*.cdx.gz")
    index_file.write_bytes(index_file.read_bytes()[:-20] + bytes(20))

    def fetch_payloads(*urls):
        urls_df = make.frame("url string", [(url,) for url in urls])
        return rows(fetch_captures(urls_df, warehouse), "payload")

    missing_urls = "http://example.com/04x", "http://a.zz"
    assert fetch_payloads("https://www.example.com/04/", *missing_urls) == [
        (b"page 4",)
    ]
    with pytest.raises(Exception, match="zlib"):
        fetch_payloads("http://example.com/29")
    with pytest.raises(FileExistsError):
        write_archive(pages_df, warehouse)


def test_writes_small_payloads_duplicate_rows_and_null_ids_as_responses(
    make, warehouse
):
    pages = [
        (1, "x"),
        (2, "x"),
        (3, "large"),
        (3, "large"),
        (4, "large"),
        (None, "large"),
    ]
    pages_df = make.frame(
        PAGES_SCHEMA, [(page_id, "http://a.example/", html) for page_id, html in pages]
    )
    write_archive(pages_df, warehouse, ArchiveLayout(min_revisit_bytes=2))
    assert rows(fetch_captures(pages_df, warehouse), "page_id", "refers_to") == [
        *((page_id, None) for page_id in (None, 1, 2, 3, 3)),
        (4, 3),
    ]


def test_failed_task_leaves_no_visible_partial_file(tmp_path):
    def generate_chunks(should_fail):
        yield b"record"
        if should_fail:
            raise RuntimeError("made-up loss of a task")

    folder = SharedFolder(tmp_path.as_uri())
    with pytest.raises(RuntimeError, match="made-up"):
        folder.add(generate_chunks(should_fail=True), ".gz")
    names = {folder.add(generate_chunks(should_fail=False), ".gz") for _ in range(2)}
    assert [
        file.name for file in tmp_path.iterdir() if re.match(r"\w", file.name)
    ] == list(names)


def test_handles_empty_input(spark, data_folder):
    assert queries.archived_pages(spark, data_folder()).count() == 0
