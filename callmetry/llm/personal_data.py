"""Detect and mask personal data (PII) using only Spark SQL functions, without a shuffle.

A regular expression finds candidate spans, a validator checks them, and context words around a
span raise or lower its score. The patterns are possessive and match only from the start of a run
of their characters, so a very long run takes linear time and cannot overflow the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    format_string,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from callmetry.llm import checksums
from callmetry.llm.expressions import bind, array_scan, substrings, text_range

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2

_SPAN_ARRAY_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    Attributes:
        kind: The label used in spans and placeholders.
        pattern: A Java regular expression. Its leftmost non-overlapping matches are the
            candidates. Substrings of a match that fails validation are not retried.
        validator: Checks whether the matched text is well formed.
        score: The base confidence of a valid match, before context adjustments.
        supporting: Context words that raise the score.
        doubting: Context words that lower the score.
        needs_digit: Whether every match has a digit, so that texts without one can be skipped.
    """

    kind: str
    pattern: str
    validator: Callable[[Column], Column]
    score: float
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    needs_digit: bool = True


def _is_valid_ipv4(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "contact",
)

# Reported by default in any context: these score at least MIN_SCORE even after the context penalty.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        score=0.9,
        supporting=("email", "mail", "contact", "write"),
        needs_digit=False,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
        score=0.7,
        supporting=("ip", "address", "host", "server", "client", "login"),
        doubting=("version", "release", "section", "build"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        lambda match: checksums.has_digit_count_between(match, 12, 19)
        & checksums.passes_luhn(match),
        score=0.7,
        supporting=("card", "credit", "debit", "visa", "mastercard", "amex", "payment"),
        doubting=("order", "tracking", "serial", "isbn"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: checksums.has_digit_count_between(match, 9, 15),
        score=0.7,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        checksums.passes_mod_97,
        score=0.6,
        supporting=("iban", "account", "bank", "transfer"),
        doubting=("order", "tracking", "serial"),
    ),
    # The remaining patterns are prone to false positives, so they need a supporting context word.
    Recognizer(
        "routing_number",
        r"[0-9](?<![0-9A-Za-z-].)[0-9]{8}(?![0-9A-Za-z-])",
        checksums.passes_routing_check,
        score=0.3,
        supporting=("routing", "aba", "bank"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        score=0.3,
        supporting=("ssn", "social security"),
        doubting=("order", "part", "invoice"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda match: match.rlike(r"^\(?[2-9]"),
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=("order", "part", "invoice"),
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        score=0.3,
        supporting=("token", "secret", "password", "key", "bearer"),
        doubting=("commit", "checksum", "digest"),
    ),
)


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all personal data in a text as an array of ``kind``, ``start``, ``end``, ``score``.

    Positions are zero-based code point offsets, and ``end`` is exclusive. Spans are sorted by
    start, then by recognizer order; spans of different kinds may overlap. A null text has no spans.
    """

    def find_candidates(has_digit: Column) -> Column:
        empty = array().cast(_SPAN_ARRAY_TYPE)
        spans_by_recognizer = [
            when(
                has_digit | lit(not recognizer.needs_digit),
                _find_scored_matches(text, recognizer, rank),
            )
            for rank, recognizer in enumerate(recognizers)
        ]
        return concat(empty, *(coalesce(spans, empty) for spans in spans_by_recognizer))

    candidates = bind(text.rlike("[0-9]"), find_candidates)
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    fields = ("kind", "start", "end", "score")
    return transform(
        accepted, lambda span: struct(*(span[key].alias(key) for key in fields))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans from :func:`find_spans` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """

    def replace_spans(detected: Column, max_ends: Column) -> Column:
        starts = array_append(detected["start"], length(text))
        gaps = zip_with(
            max_ends, starts, lambda pos, start: text_range(pos, greatest(pos, start))
        )
        placeholders = zip_with(
            detected,
            max_ends,
            lambda span, pos: when(
                span["start"] >= pos, format_string("[%s]", upper(span["kind"]))
            ),
        )
        parts = zip_with(
            substrings(text, gaps),
            placeholders,
            lambda gap, label: concat_ws("", gap, label),
        )
        return array_join(parts, "")

    def mask_if_detected(detected: Column) -> Column:
        max_ends = array_scan(detected["end"], greatest)
        return when(
            size(detected) > 0,
            bind(max_ends, lambda ends: replace_spans(detected, ends)),
        )

    return coalesce(bind(spans, mask_if_detected), text)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, including duplicate rows and null ids."""
    return docs.select(
        "doc_id", find_spans(col("text"), recognizers, min_score).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask the personal data in ``text``, preserving all rows and other columns."""
    text = col("text")
    return docs.withColumn(
        "text", mask_spans(text, find_spans(text, recognizers, min_score))
    )


def _find_scored_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's matches, or null if there are none. Invalid matches score null."""

    def locate_matches(matches: Column) -> Column:
        # Spark does not return match positions, so derive them from the match and gap lengths.
        gaps = F.slice(split(text, recognizer.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = F.slice(array_scan(lengths, lambda acc, x: acc + x), 2, size(matches))
        return zip_with(
            matches,
            ends,
            lambda match, end: text_range(end - length(match), end).withField(
                "match", match
            ),
        )

    def score_in_context(locations: Column) -> Column:
        windows = transform(
            locations,
            lambda loc: text_range(
                greatest(loc["start"] - _CONTEXT_CHARS, lit(0)),
                loc["end"] + _CONTEXT_CHARS,
            ),
        )
        return zip_with(locations, substrings(text, windows), build_span)

    def build_span(loc: Column, window: Column) -> Column:
        context = replace(window, loc["match"], lit(" "))
        score = when(
            recognizer.validator(loc["match"]), _score_match(recognizer, context)
        )
        return struct(loc["start"], lit(rank), loc["end"], lit(recognizer.kind), score)

    return bind(
        regexp_extract_all(text, lit(recognizer.pattern), 0),
        lambda matches: when(
            size(matches) > 0, bind(locate_matches(matches), score_in_context)
        ),
    ).cast(_SPAN_ARRAY_TYPE)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for words, delta in (
        (recognizer.supporting, _CONTEXT_BOOST),
        (recognizer.doubting, -_CONTEXT_PENALTY),
    ):
        if words:
            words_pattern = "|".join(rf"\Q{word}\E" for word in words)
            has_context_word = context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{words_pattern})(?!\p{{L}})"
            )
            score += when(has_context_word, delta).otherwise(0.0)
    return least(F.round(score, 2), lit(1.0))
