"""Tests that sentence span deduplication keeps only the first occurrence of each span."""

import re

import pytest

from callmetry.llm.sentence_spans import SpanSize, remove_repeated_spans
from callmetry.operators import lookups
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    collect_by_id,
    words_of,
)


def sentences_of(text):
    sentences = []
    for line in (text or "").split("\n"):
        sentences.append([])
        for word in words_of(line):
            sentences[-1].append(word)
            if re.search(r"""[.!?]["')\]]?\Z""", word):
                sentences.append([])
    return [sentence for sentence in sentences if sentence]


def reference_deduplicate_spans(texts, size):
    """Deduplicate spans sequentially and yield the remaining words of each text."""

    def is_span(window):
        word_count = sum(map(len, window))
        return word_count >= size.enough_words or (
            len(window) >= size.sentences and word_count >= size.min_words
        )

    seen = set()
    for sentences in map(sentences_of, texts):
        count, spans, removed = len(sentences), set(), set()
        for i in range(count):
            forward_ranges = ((i, end) for end in range(i + 1, count + 1))
            backward_ranges = ((start, i + 1) for start in range(i, -1, -1))
            for ranges in (forward_ranges, backward_ranges):
                spans.add(
                    next(
                        (span for span in ranges if is_span(sentences[slice(*span)])),
                        None,
                    )
                )
        for start, end in sorted(spans - {None}):
            key = ascii_lower(
                " ".join(word for words in sentences[start:end] for word in words)
            )
            if key in seen:
                removed.update(range(start, end))
            seen.add(key)
        yield [
            word
            for i, words in enumerate(sentences)
            if i not in removed
            for word in words
        ]


def test_matches_sequential_reference(documents, sample, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    generator = TextGenerator()
    sentences = [
        f"{generator.text(n)}{end}"
        for n in (1, 6, 30)
        for end in (". ", '!" ', "\n", "? ")
    ]
    shuffled = ["".join(generator.random.choices(sentences, k=9)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *shuffled,
        *(row[1] for row in sample("documents")[:300]),
    ]
    result = collect_by_id(remove_repeated_spans(documents(texts)))
    for n, (text, remaining) in enumerate(
        zip(texts, reference_deduplicate_spans(texts, SpanSize()), strict=True)
    ):
        assert words_of(result[n]["text"]) == remaining
        assert result[n]["n_sentences"] == len(sentences_of(text))
        assert result[n]["n_removed_chars"] == len(text or "") - len(
            result[n]["text"] or ""
        )
        assert (result[n]["text"] == text) == (result[n]["n_removed_sentences"] == 0)


def test_keeps_first_occurrence_and_preserves_line_breaks(documents):
    passage = TextGenerator().sentences(4)
    long_sentence = TextGenerator(1).sentences(1, words=60)
    cases = {
        f"First. {passage} {long_sentence}": f"First. {passage} {long_sentence}",
        f"Before. {passage}\nAfter.": "Before.\nAfter.",
        f"Above.\n{passage} Beside.": "Above.\nBeside.",
        ascii_lower(passage).replace(" ", "\t "): "",
        f"Left. {long_sentence} Right.": "Left. Right.",
        "Yes. No. Maybe. Yes. No. Maybe.": "Yes. No. Maybe. Yes. No. Maybe.",
    }
    result = remove_repeated_spans(documents(list(cases)))
    assert rows(result, "doc_id", "text") == list(enumerate(cases.values()))


def test_handles_duplicate_rows_null_ids_and_long_text(documents):
    text = TextGenerator().sentences(10_000)
    result = remove_repeated_spans(documents([text] * 5, ids=[None, 1, 1, 2, 2]))
    assert rows(result, "doc_id", "text") == [
        (None, text),
        (1, text),
        (1, text),
        (2, ""),
        (2, ""),
    ]


def test_handles_empty_input_and_rejects_invalid_span_size(documents):
    assert remove_repeated_spans(documents([])).count() == 0
    with pytest.raises(ValueError, match="min_words"):
        SpanSize(min_words=30)
