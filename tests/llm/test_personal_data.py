"""Tests PII detection against a regex reference implementation. All PII here is synthetic."""

import hashlib
import random
import re

from callmetry.llm import queries
from callmetry.llm.personal_data import find_personal_data, mask_personal_data
from tests.builders import rows
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_summary(text):
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    counts = [sum(span[3] == kind for span in spans) for kind in REFERENCE_DETECTORS]
    return (*counts, hashlib.sha256(serialized.encode()).hexdigest())


def detect_pii_spans(documents, *texts):
    result = collect_by_id(find_personal_data(documents(texts)))
    return [
        [
            (s["kind"], text[s["start"] : s["end"]], s["score"])
            for s in result[n]["spans"]
        ]
        for n, text in enumerate(texts)
    ]


def test_high_confidence_detectors_match_regex_reference(spark, data_folder, sample):
    rng = random.Random(1)
    fragments = [
        *"@.-+() \n0a😀é",
        "1.2",
        ".255",
        ".256",
        ".0007",
        "a@b.c",
        "4111 1111 ",
        "1111",
        "+49 30",
    ]
    fragments += ["000000", "1234567", "9" * 25]
    fuzzed = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *fuzzed,
        "a@b.c_d@e.f",
        "+000000000000",
        *(row[1] for row in sample("documents")),
    ]
    result = queries.personal_data_spans(spark, data_folder(documents=enumerate(texts)))
    expected = [(n, *reference_pii_summary(text)) for n, text in enumerate(texts)]
    assert rows(result.drop("spans")) == expected
    assert all(sum(row[i] for row in expected) > 20 for i in range(1, 5))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))


def test_detection_uses_checksums_and_context_keywords(documents):
    assert detect_pii_spans(
        documents,
        "Send it to GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32.",
        "Routing 021000021 or 021000022",
        "SSN: 123-45-6789, 000-45-6789",
        "Just 123-45-6789 and 021000021 and 212-555-0100 and 0123456789abcdef0123456789",
        "Call (212) 555-0100",
        'api_key = "0123456789abcdef0123456789"',
        "server 10.0.0.1",
        "version 10.0.0.1",
    ) == [
        [("iban", "GB82 WEST 1234 5698 7654 32", 0.6)],
        [("routing_number", "021000021", 0.6)],
        [("ssn", "123-45-6789", 0.6)],
        [],
        [("local_phone", "(212) 555-0100", 0.6)],
        [("secret", "0123456789abcdef0123456789", 0.6)],
        [("ip", "10.0.0.1", 1.0)],
        [("ip", "10.0.0.1", 0.5)],
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_data(documents):
    texts = [
        "😀 a@b.org, é 10.0.0.1",
        "+4111111111119 x",
        "1.2.3.4@b.c!",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(texts)
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    expected = ["😀 [EMAIL], é [IP]", "[PHONE] x", "[EMAIL]!", *EDGE_CASE_TEXTS]
    assert rows(masked, "doc_id", "text") == list(enumerate(expected))


def test_masking_handles_long_character_runs_and_many_spans(documents):
    runs = ["7" * 200_000, "1-" * 100_000, "a" * 200_000 + "@", "+1" + "(" * 200_000]
    texts = [*runs, "a@b" + ".c" * 100_000, "é a@b.c " * 20_000]
    expected = [*runs, "[EMAIL]", "é [EMAIL] " * 20_000]
    assert rows(mask_personal_data(documents(texts)), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(documents):
    result = find_personal_data(documents(["a@b.c"] * 3, ids=[7, 7, None]))
    assert rows(result, "doc_id", "spans.end") == [(None, [5]), (7, [5]), (7, [5])]
    assert find_personal_data(documents([])).count() == 0
