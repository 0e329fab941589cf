"""Tests that the vectorized text helpers match plain Python on arbitrary input."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from callmetry.llm import batches, vectors
from callmetry.llm.texts import TextBuffer
from tests.llm.corpus import words_of

TEXTS = st.lists(st.none() | st.text("ab \n\t\x00é😀", max_size=40), max_size=6)
hypothesis_settings = settings(deadline=None, database=None)


def assert_one_to_one(hashes, values):
    assert (
        len(set(zip(hashes, values, strict=True)))
        == len(set(hashes))
        == len(set(values))
    )


@hypothesis_settings
@given(TEXTS)
def test_splits_and_hashes_words_and_lines(values):
    buffer = TextBuffer(pa.array(["sliced off", *values], pa.string())[1:])
    for segments, split in (
        (buffer.words(), words_of),
        (buffer.lines(), lambda t: (t or "").split("\n")),
    ):
        expected = [segment for value in values for segment in split(value)]
        assert segments.counts().tolist() == [len(split(value)) for value in values]
        assert buffer.characters(segments).tolist() == list(map(len, expected))
        assert_one_to_one(buffer.hashes(segments).tolist(), expected)


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=12))
def test_rolling_hashes_match_iff_ranges_are_equal(values):
    starts, ends = np.triu_indices(len(values) + 1, 1)
    hashes = (
        vectors.RollingHash(vectors.splitmix64(np.array(values, np.int64)))
        .of(starts, ends)
        .tolist()
    )
    ranges = [tuple(values[start:end]) for start, end in zip(starts, ends, strict=True)]
    assert_one_to_one(hashes, ranges)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=20))
def test_component_root_is_smallest_reachable_node(edges):
    labels = list(range(15))
    for left, right in edges * 15:
        labels[left] = labels[right] = min(labels[left], labels[right])
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    assert vectors.find_component_roots(15, *endpoints).tolist() == labels


def test_chunking_preserves_rows_and_order():
    texts = [
        None,
        "a" * 3 * batches.CHUNK_BYTES,
        "",
        *["b" * (batches.CHUNK_BYTES // 2)] * 5,
    ]
    batch = pa.record_batch({"text": texts})
    chunks = list(batches.iter_text_chunks([batch.slice(0, 0), batch]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert list(map(len, chunks)) == [2, 3, 2, 1]
