"""Tests that importance resampling keeps held-out high-quality documents and samples by weight."""

import math

import pytest

from callmetry.llm.importance import resample, select_by_quality
from callmetry.llm.tables import read_table
from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, words_of

LABELS_SCHEMA = "doc_id long, quality int"
WEIGHTS_SCHEMA = "doc_id long, log_weight double"


def test_separates_held_out_documents_by_quality(spark, make, sample, sample_dir):
    labels = [row[:2] for row in sample("labels")]
    docs = read_table(spark, sample_dir, "documents")
    result = collect_by_id(
        select_by_quality(docs, make.frame(LABELS_SCHEMA, labels[::2]))
    )

    def compute_keep_rate(quality):
        kept_flags = [
            result[doc_id]["kept"] for doc_id, label in labels[1::2] if label == quality
        ]
        return sum(kept_flags) / len(kept_flags)

    assert len(result) == docs.count()
    assert compute_keep_rate(1) >= 0.98 and compute_keep_rate(0) <= 0.1


def test_sampling_is_weighted_and_independent_of_partitioning(make, as_on_a_cluster):
    weights = make.frame(
        WEIGHTS_SCHEMA, [(n, math.log(3) * (n % 2)) for n in range(40_000)]
    )
    sampled = rows(resample(weights, 1000).filter("kept"), "doc_id")
    assert len(sampled) == 1000
    assert sum(doc_id % 2 for (doc_id,) in sampled) == pytest.approx(750, abs=45)
    assert (
        rows(resample(weights.repartition(5), 1000).filter("kept"), "doc_id") == sampled
    )
    assert rows(resample(weights, 1000, seed=1).filter("kept"), "doc_id") != sampled


def test_sampling_counts_duplicates_separately_and_excludes_null_weights(make):
    weights = make.frame(
        WEIGHTS_SCHEMA, [(None, 99.0), (1, 50.0), (1, 50.0), (2, None)]
    )
    assert rows(resample(weights, 2), "doc_id", "kept") == [
        (None, True),
        (1, False),
        (1, True),
        (2, False),
    ]
    assert rows(resample(weights, 9).filter("NOT kept"), "doc_id") == [(2,)]


@pytest.mark.parametrize(
    "labels", [[], [(3, None), (None, 1), (4, 0), (4, 1), (99, 1)]]
)
def test_keeps_all_non_blank_documents_when_target_set_is_empty(
    make, documents, labels
):
    result = select_by_quality(
        documents(EDGE_CASE_TEXTS), make.frame(LABELS_SCHEMA, labels)
    )
    expected = [
        (0.0, True) if words_of(text) else (None, False) for text in EDGE_CASE_TEXTS
    ]
    assert [row[1:] for row in rows(result, "doc_id", "log_weight", "kept")] == expected


def test_handles_empty_input(make, documents):
    assert (
        select_by_quality(documents([]), make.frame(LABELS_SCHEMA, [(1, 1)])).count()
        == 0
    )
