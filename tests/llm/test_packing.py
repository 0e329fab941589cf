"""Tests that packing preserves all tokens, respects the token budget and minimizes padding."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callmetry.llm.packing import (
    find_optimal_bucket_bounds,
    pack_sequences,
    build_padded_batches,
)
from callmetry.llm.tokens import Vocabulary
from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator

VOCABULARY = Vocabulary.load()
ENCODING = VOCABULARY.encoding()
ENCODE = VOCABULARY.encoder()
FRAGMENTS = [
    *" \n\t.,'!1a",
    "  ",
    "the",
    "'s",
    "'ll",
    "é",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "😀",
]


def ids_in(tokens):
    return np.frombuffer(tokens, VOCABULARY.id_type()).tolist()


def total_padded_length(histogram, bounds):
    return sum(
        n * min(b for b in bounds if b >= length) for length, n in histogram.items()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = ENCODE(pa.array(texts, pa.string())).to_pylist()
    assert list(map(ids_in, encoded)) == [
        ENCODING.encode_ordinary(text or "") for text in texts
    ]


def test_long_whitespace_run_round_trips():
    text = f"a{' ' * 1_200_000}b"
    assert ENCODING.decode(ids_in(ENCODE(pa.array([text]))[0].as_py())) == text


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 99), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, num_buckets):
    candidates = combinations(histogram, min(num_buckets, len(histogram)) - 1)
    min_total = min(
        total_padded_length(histogram, [*inner, max(histogram)]) for inner in candidates
    )
    bounds = find_optimal_bucket_bounds(histogram, num_buckets)
    assert (
        len(bounds) <= num_buckets
        and total_padded_length(histogram, bounds) == min_total
    )


def test_packing_round_trips_texts_and_fills_batches(
    documents, as_on_a_cluster, settings
):
    generator = TextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *(generator.text(n % 60) for n in range(400)),
    ]
    packed = pack_sequences(
        documents(texts), VOCABULARY, max_length=100, buckets=4, token_budget=450
    )
    result = rows(packed)
    tokens = defaultdict(list)
    batches = defaultdict(list)
    for doc_id, start, length, _, padded_length, batch_id, slot, ids in result:
        assert (
            start == len(tokens[doc_id])
            and 0 < length == len(ids_in(ids)) <= padded_length
        )
        tokens[doc_id] += ids_in(ids)
        batches[batch_id, padded_length].append(slot)
    assert [ENCODING.decode(tokens[n]) for n in range(len(texts))] == [
        t or "" for t in texts
    ]

    histogram = Counter(row[2] for row in result)
    assert sum(row[4] for row in result) == total_padded_length(
        histogram, find_optimal_bucket_bounds(histogram, 4)
    )
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 450
        )
        assert (
            len(slots) == 450 // padded_length
            or (batch_id + 1, padded_length) not in batches
        )

    settings("spark.sql.shuffle.partitions", "3")
    assert (
        rows(pack_sequences(documents(texts).repartition(3), VOCABULARY, 100, 4, 450))
        == result
    )


def test_padded_batch_includes_duplicate_rows_and_null_ids(documents):
    packed = pack_sequences(
        documents(["a", "a", "a b c"], ids=[7, 7, None]), VOCABULARY, buckets=1
    )
    ((_, width, doc_ids, lengths, tokens),) = rows(
        build_padded_batches(packed, VOCABULARY, pad_id=50256)
    )
    padded = ENCODING.encode("a") + [50256] * 2
    unpadded = ENCODING.encode("a b c")
    assert Counter(zip(doc_ids, lengths, strict=True)) == {(7, 1): 2, (None, 3): 1}
    assert np.reshape(ids_in(tokens), (3, width)).tolist() == [
        padded if doc_id else unpadded for doc_id in doc_ids
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    packed = pack_sequences(
        spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text"), VOCABULARY
    )
    assert ENCODING.decode(ids_in(packed.first().tokens)) == "a\ufffd"


def test_handles_empty_input_and_rejects_invalid_token_budget(documents):
    assert pack_sequences(documents([]), VOCABULARY).count() == 0
    with pytest.raises(ValueError, match="token_budget"):
        pack_sequences(documents([]), VOCABULARY, max_length=10, token_budget=9)
