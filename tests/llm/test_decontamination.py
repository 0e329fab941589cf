"""Tests that pruned search matches exhaustive BM25 and verification rejects false positives."""

import numpy as np
import pytest

from callmetry.llm import queries, vectors
from callmetry.llm.bm25 import BM25Index
from callmetry.llm.decontamination import (
    to_completion_items,
    find_leaks,
    flag_contaminated,
)
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def brute_force_scores(items, query_terms, vocab_size):
    term_freqs = np.array([np.bincount(item, minlength=vocab_size) for item in items])
    lengths = term_freqs.sum(axis=1, keepdims=True)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    idf = np.log(1 + (len(items) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf
        * term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    has_term = np.array(
        [np.bincount(query, minlength=vocab_size) > 0 for query in query_terms]
    )
    return has_term @ weights.T / np.maximum(weights.sum(axis=1), 1e-300)


@pytest.mark.parametrize("block_size", [1, 3, 64])
@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_search_matches_brute_force_bm25(threshold, block_size):
    rng = np.random.default_rng(block_size)
    items = [rng.zipf(1.3, rng.integers(0, 25)) % 300 for _ in range(250)]
    query_terms = [
        np.append(rng.zipf(1.3, 30) % 300, item[rng.integers(0, 8) :]) for item in items
    ]
    index = BM25Index(
        vectors.splitmix64(np.concatenate(items)),
        np.array(list(map(len, items))),
        threshold,
        block_size,
    )
    term_ids = index.terms_of(vectors.splitmix64(np.concatenate(query_terms)))
    term_query_ids = np.repeat(np.arange(len(query_terms)), list(map(len, query_terms)))
    query_ids, item_ids, scores = index.search(
        term_query_ids[term_ids >= 0], term_ids[term_ids >= 0]
    )

    expected = brute_force_scores(items, query_terms, 300).round(9)
    assert sorted(zip(query_ids, item_ids, strict=True)) == list(
        map(tuple, np.argwhere(expected >= threshold))
    )
    assert len(scores) > 20 and scores == pytest.approx(expected[query_ids, item_ids])


@pytest.mark.parametrize("index_bytes", [2**20, 4000])
def test_detects_embedded_leaks_and_ignores_shuffled_words(
    make, documents, index_bytes
):
    generator = TextGenerator()
    items = [(n, generator.text(30), generator.text(6)) for n in range(20)]
    items += [
        (20, generator.text(200), None),
        (21, None, None),
        (None, "", "?"),
        items[0],
    ]
    (_, question, answer), shuffled = items[0], " ".join(sorted(items[1][1].split()))
    texts = [
        f"{generator.text(50_000)} {question.upper()}?\nAnswer: {answer}!",
        f"{question} {generator.text(300)}",
        f"{generator.edited(question, 2)} {answer}",
        f"{generator.text(333)} {items[20][1]} {generator.text(40)}",
        f"{shuffled} {items[1][2]}",
        answer,
        *EDGE_CASE_TEXTS,
    ]
    benchmark = with_conflicting_columns(make.frame(ITEMS_SCHEMA, items))
    leaks = find_leaks(documents(texts), benchmark, index_bytes=index_bytes)
    assert rows(leaks.drop("score")) == [
        (0, 0, 1.0, 1.0),
        (1, 0, 1.0, 0.0),
        (2, 0, pytest.approx(0.85, abs=0.1), 1.0),
        (3, 20, 1.0, None),
    ]


def test_detects_item_at_every_offset(make, documents):
    generator = TextGenerator()
    item = generator.text(64)
    docs = documents(
        [f"{generator.text(n)} {item} {generator.text(n % 5)}" for n in range(200)]
    )
    leaks = find_leaks(
        docs,
        to_completion_items(
            make.frame("item_id long, text string", [(1, item), (2, None)])
        ),
    )
    assert rows(leaks) == [(n, 1, 1.0, 1.0, 1.0) for n in range(200)]


def test_flags_sample_documents_containing_benchmark_items(spark, sample, sample_dir):
    def normalize(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = [(item_id, normalize(text)) for item_id, text in sample("benchmark")]
    result = collect_by_id(queries.benchmark_contamination(spark, sample_dir))
    for doc_id, text in ((row[0], normalize(row[1])) for row in sample("documents")):
        assert result[doc_id]["item_ids"] == [
            item_id for item_id, item in items if item in text
        ]
    assert sum(row["contaminated"] for row in result.values()) > 10


def test_handles_duplicate_rows_null_ids_and_empty_inputs(make, documents):
    items = make.frame(ITEMS_SCHEMA, [(1, "two plus two", "four")])
    docs = documents(
        ["Two plus two: four."] * 3 + ["two plus two"], ids=[7, 7, None, 8]
    )
    flags = flag_contaminated(docs, find_leaks(docs, items))
    assert rows(flags, "doc_id", "item_ids") == [
        (None, [1]),
        (7, [1]),
        (7, [1]),
        (8, []),
    ]
    assert (
        find_leaks(docs, items.limit(0)).count()
        == find_leaks(documents([]), items).count()
        == 0
    )
