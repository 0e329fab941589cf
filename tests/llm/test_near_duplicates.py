"""Tests that near-duplicate clusters, including very large ones, match an all-pairs comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from callmetry.llm import queries, vectors
from callmetry.llm.chosen_path import ForestConfig
from callmetry.llm.components import connected_components
from callmetry.llm.exact_links import BlockSize
from callmetry.llm.near_duplicates import group_near_duplicates
from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, ascii_lower, words_of


def brute_force_clusters(texts, size):
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in (words_of(ascii_lower(text)) for text in texts)
    ]
    postings, labels = defaultdict(list), list(range(len(shingle_sets)))
    for doc_id, shingles in enumerate(shingle_sets):
        for other_id, overlap in Counter(
            i for shingle in shingles for i in postings[shingle]
        ).items():
            pair = labels[doc_id], labels[other_id]
            union_size = len(shingles) + len(shingle_sets[other_id]) - overlap
            if 100 * overlap >= 80 * union_size and len(set(pair)) > 1:
                labels = [min(pair) if label in pair else label for label in labels]
        for shingle in shingles:
            postings[shingle].append(doc_id)
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def test_clusters_match_brute_force_on_sample_and_edge_cases(
    spark, data_folder, sample
):
    generator = TextGenerator()
    at_threshold = [generator.words(53) for _ in range(300)]
    pairs = [
        " ".join(words[:end])
        for n, words in enumerate(at_threshold)
        for end in (53, 42 + n % 2)
    ]
    short_texts = ["A b", "a\nB", "b a", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *short_texts,
        *pairs,
        *(row[1] for row in sample("documents")),
    ]
    result = queries.near_duplicate_groups(
        spark, data_folder(documents=enumerate(texts))
    )
    assert rows(result) == brute_force_clusters(texts, 4)


def test_clusters_exceeding_leaf_and_block_size_match_brute_force(documents):
    generator = TextGenerator()
    base_text = generator.text(120)
    boilerplate = generator.text(60)
    words = generator.words(400)
    texts = [
        *[base_text] * 80,
        *(generator.edited(base_text, 1 + n % 5) for n in range(200)),
        *(f"{boilerplate} {generator.text(25)}" for _ in range(120)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
    ]
    texts += [generator.edited(text, 1) for text in texts[80:400:4]]
    generator.random.shuffle(texts)
    options = {
        "forest": ForestConfig(leaf_size=8),
        "block_size": BlockSize(documents=40),
    }
    assert rows(
        group_near_duplicates(documents(texts), **options)
    ) == brute_force_clusters(texts, 5)


def test_handles_duplicate_rows_null_ids_and_long_text(documents):
    text = TextGenerator().text(100_000)
    docs = documents(
        [text] * 3 + [TextGenerator(1).edited(text, 50)] * 2,
        ids=[None, -(2**63), 3, 9, 9],
    )
    assert rows(group_near_duplicates(docs), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (-(2**63), -(2**63), True),
        *((doc_id, -(2**63), False) for doc_id in (3, 9, 9)),
    ]


def test_handles_empty_input(documents):
    assert group_near_duplicates(documents([])).count() == 0


def test_higher_recall_requires_more_trees():
    assert (
        ForestConfig(threshold=1.0).trees()
        == 1
        < ForestConfig(recall=0.9).trees()
        < ForestConfig().trees()
    )
    with pytest.raises(ValueError, match="recall"):
        ForestConfig(recall=1.0)


def test_finds_connected_components_across_partitions(make, as_on_a_cluster, settings):
    settings("spark.sql.shuffle.partitions", "4")
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(200, 400), 200)
    edges = [
        *((n, n + 1) for n in range(199)),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((n, 699) for n in range(400, 700)),
        *((rng.randrange(700, 1500), rng.randrange(700, 1500)) for _ in range(500)),
    ]
    labels = vectors.find_component_roots(1500, *np.array(edges).T).tolist()
    edges_df = make.frame("node long, parent long", [*edges, *edges[:9], (None, 5)])
    result = connected_components(edges_df, links_per_task=300)
    assert rows(result) == [(n, root) for n, root in enumerate(labels) if n != root]
