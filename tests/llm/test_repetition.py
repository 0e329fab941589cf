"""Tests repetition metrics against a brute-force count, and rule thresholds at their boundaries."""

from collections import Counter

import pytest

from callmetry.llm.repetition import RepetitionRules, evaluate_repetition
from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, words_of


def reference_repetition_metrics(text):
    words, rules = words_of(text), RepetitionRules()
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())

    def find_repeated_ngram_words(n):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }
        return [words[i] for i in positions]

    def compute_char_share(subset):
        return sum(map(len, subset)) / max(1, sum(map(len, words)))

    failed = len(words) < 20 or 100 * len(find_repeated_ngram_words(8)) > 30 * len(
        words
    )
    line_share = compute_char_share(words_of(" ".join(duplicate_lines)))
    shares = {
        n: compute_char_share(find_repeated_ngram_words(n))
        for n in rules.max_ngram_shares
    }
    within_limits = all(
        shares[n] <= limit for n, limit in rules.max_ngram_shares.items()
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_ngram_words(8)),
        "base_failed": failed,
        "kept": not failed and line_share <= rules.max_line_share and within_limits,
        "dup_line_share": line_share,
    } | {f"dup_{n}gram_share": value for n, value in shares.items()}


def test_metrics_match_brute_force(documents, sample):
    generator = TextGenerator()
    repetitive_texts = [
        "".join(generator.random.choices(["a ", "b ", "é\n", "\n", "<|> "], k=300))
        for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generator.text(60_000),
        *(row[1] for row in sample("documents")[:150]),
    ]
    result = collect_by_id(evaluate_repetition(documents(texts)))
    assert result == {
        n: {"doc_id": n, **reference_repetition_metrics(text)}
        for n, text in enumerate(texts)
    }


def test_base_rules_at_threshold_boundaries(documents):
    generator = TextGenerator()
    phrase = generator.text(15)
    texts = [
        generator.text(19),
        generator.text(20),
        *(f"{phrase} {generator.text(n)} {phrase}" for n in (69, 70)),
    ]
    lenient_rules = RepetitionRules(max_ngram_shares={})
    assert rows(
        evaluate_repetition(documents(texts), lenient_rules),
        "doc_id",
        "base_failed",
        "kept",
    ) == [
        (0, True, False),
        (1, False, True),
        (2, True, False),
        (3, False, True),
    ]


def test_short_repeats_and_duplicate_lines_fail_only_extended_rules(documents):
    generator = TextGenerator()
    phrase = generator.text(5)
    line = generator.text(3)
    texts = [
        " ".join(f"{phrase} {generator.text(5)}" for _ in range(6)),
        "\n".join(f"{line}\n{generator.text(6)}" for _ in range(8)),
    ]
    result = rows(
        evaluate_repetition(documents(texts)), "base_failed", "kept", "dup_5gram_share"
    )
    assert result == [(False, False, 0.0), (False, False, pytest.approx(0.5))]


def test_handles_duplicate_rows_null_ids_and_empty_input(documents):
    text = TextGenerator().text(30)
    result = evaluate_repetition(documents([text] * 3, ids=[7, 7, None]))
    assert rows(result, "doc_id", "kept") == [(None, True), (7, True), (7, True)]
    assert evaluate_repetition(documents([])).count() == 0
