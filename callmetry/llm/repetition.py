"""Quality rules that reject documents with too much internal repetition."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from callmetry.llm import vectors
from callmetry.llm.batches import map_texts
from callmetry.llm.tables import select_id_and_text
from callmetry.llm.texts import TextRanges, TextBuffer, byte_class

# Characters that are common in markup and spam, and rare in prose.
_SYMBOL_BYTES = byte_class(b"#*$%&|<>")

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for repetition within a document.

    Attributes:
        min_words: The minimum word count; shorter documents fail.
        window_words: The n-gram length used to compute ``n_repeat_words``.
        max_repeat_words_pct: The maximum percentage of words in repeated n-grams of that length.
        max_line_share: The maximum fraction of word characters in lines that duplicate an earlier
            line.
        max_ngram_shares: By n-gram length, the maximum fraction of word characters in n-grams that
            occur more than once. These count the first occurrence too, so they are twice the limits
            of Rae et al., "Scaling Language Models" (2021).
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_words_pct: int = 30
    max_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
    )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Compute repetition metrics over each document's full text and check them against the rules.

    Words are delimited by ASCII whitespace and are case-sensitive. Each row is evaluated
    independently, without a shuffle, so duplicate rows and null ids are preserved. A null or empty
    text has all-zero metrics and fails the minimum word count.

    Returns:
        ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words``,
        ``base_failed`` (too few words, or too many repeated ones), ``kept`` (all rules pass),
        and the fractions of word characters ``dup_line_share`` and ``dup_<n>gram_share``.
    """
    rules = rules or RepetitionRules()
    limits = {
        f"dup_{n}gram": share for n, share in sorted(rules.max_ngram_shares.items())
    }
    limits = {"dup_line": rules.max_line_share, **limits}
    columns = ["doc_id", *_COUNT_COLUMNS, *(f"{name}_chars" for name in limits)]
    schema = ", ".join(f"{name} long" for name in columns)
    metrics = map_texts(
        select_id_and_text(docs),
        partial(_compute_repetition_metrics, rules=rules),
        schema,
    )

    shares = {
        name: col(f"{name}_chars") / greatest("word_chars", lit(1)) for name in limits
    }
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_words_pct * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    passes_rules = least(
        ~base_failed, *(shares[name] <= limit for name, limit in limits.items())
    )
    return metrics.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        *(share.alias(f"{name}_share") for name, share in shares.items()),
    )


def _compute_repetition_metrics(
    docs: pa.RecordBatch, rules: RepetitionRules
) -> pa.RecordBatch:
    texts = TextBuffer(docs["text"])
    words, lines = texts.words(), texts.lines()
    word_lengths = texts.characters(words)

    def count_chars(word_mask: np.ndarray) -> np.ndarray:
        return vectors.list_sums(word_lengths * word_mask, words.offsets)

    starts, ends = (
        np.searchsorted(words.starts, bounds) for bounds in (lines.starts, lines.ends)
    )
    is_dup_line = vectors.is_duplicate_in_list(texts.hashes(lines), lines.owners()) & (
        ends > starts
    )
    in_dup_line = vectors.coverage_mask(
        len(word_lengths), starts[is_dup_line], ends[is_dup_line]
    )
    ngram_lengths = {rules.window_words, *rules.max_ngram_shares}
    ngram_masks = dict(_find_repeated_ngrams(texts.hashes(words), words, ngram_lengths))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts(),
            "word_chars": vectors.list_sums(word_lengths, words.offsets),
            "n_symbols": vectors.list_sums(texts.among(_SYMBOL_BYTES), texts.offsets),
            "n_dup_lines": vectors.list_sums(is_dup_line, lines.offsets),
            "n_repeat_words": vectors.list_sums(
                ngram_masks[rules.window_words], words.offsets
            ),
            "dup_line_chars": count_chars(in_dup_line),
        }
        | {
            f"dup_{n}gram_chars": count_chars(ngram_masks[n])
            for n in sorted(rules.max_ngram_shares)
        }
    )


def _find_repeated_ngrams(
    hashes: np.ndarray, words: TextRanges, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with a mask of the words covered by an n-gram repeated in the same text.

    The prefix of a repeated n-gram is also repeated, so each length only checks the start positions
    that matched at the previous length.
    """
    rolling_hash = vectors.RollingHash(hashes)
    doc_idx = words.owners()
    starts = np.arange(len(hashes))
    for length in sorted(lengths):
        starts = starts[starts + length <= words.offsets[doc_idx[starts] + 1]]
        keys = rolling_hash.of(starts, starts + length) + vectors.splitmix64(
            doc_idx[starts]
        )
        order = np.argsort(keys)
        is_first = vectors.is_run_start(keys[order])
        starts = starts[order[~(is_first & np.roll(is_first, -1))]]
        yield length, vectors.coverage_mask(len(hashes), starts, starts + length)
