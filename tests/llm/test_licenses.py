"""Tests for exact matching of license statements and fuzzy matching of long ones."""

import random
import re

import pytest

from callmetry.llm import queries
from callmetry.llm.license_texts import COMMON_PHRASES, TEMPLATES
from callmetry.llm.licenses import find_licenses
from tests.builders import rows
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, ascii_lower, collect_by_id


def brute_force_license_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (i, label)
        for label, phrase in COMMON_PHRASES
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_common_phrase_detection_matches_brute_force(spark, data_folder, sample):
    rng = random.Random(2)
    fragments = [
        "Under THE ",
        "mit-",
        "license, ",
        "CC BY_",
        "nc\n",
        "Apache License ",
        "version 2.",
        "é",
    ]
    fuzzed = ["".join(rng.choices(fragments, k=50)) for _ in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed,
        "cc by nc " * 5000,
        *(row[1] for row in sample("documents")),
    ]
    result = queries.license_labels(spark, data_folder(documents=enumerate(texts)))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))
    for (_, *phrase_summary, labels, score), text in zip(
        rows(result), texts, strict=True
    ):
        assert tuple(phrase_summary) == brute_force_license_matches(text)
        assert set(phrase_summary[-1].split(",")) <= {"", *labels.split(",")}
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_fuzzy_matching_merges_hits_on_nearby_diagonals(documents):
    generator = TextGenerator()
    words = generator.words(40)
    prefix = generator.words(7)
    variants = [
        words,
        [*words[:10], "added", "twice", *words[10:25], *words[26:]],
        [*words[:20], *generator.words(30), *words[20:]],
        words[:30],
        words * 2,
    ]
    docs = documents([" ".join(prefix + variant) for variant in variants])
    result = collect_by_id(find_licenses(docs, [("made-up", " ".join(words))]))
    spans = [
        [(s["start"], s["end"], s["score"], s["exact"]) for s in result[n]["spans"]]
        for n in range(5)
    ]
    assert spans == [
        [(7, 47, 1.0, True)],
        [(7, 48, 39 / 41, False)],
        [],
        [],
        [(7, 47, 1.0, True), (47, 87, 1.0, True)],
    ]


def test_each_template_matches_only_its_own_label(documents):
    result = collect_by_id(
        find_licenses(documents([text.upper() for _, text in TEMPLATES]))
    )
    for n, (label, _) in enumerate(TEMPLATES):
        assert {span["label"] for span in result[n]["spans"]} == {label}


def test_handles_duplicate_rows_null_ids_and_empty_input(documents):
    result = find_licenses(
        documents(["cc by nc"] * 3 + ["other"], ids=[7, 7, None, None])
    )
    assert rows(result, "doc_id", "spans.label") == [
        (None, []),
        (None, ["cc-by-nc"]),
        (7, ["cc-by-nc"]),
    ]
    assert find_licenses(documents([])).count() == 0
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses(documents([]), [("short", "two words")])
