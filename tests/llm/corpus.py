"""Test data and helpers for the corpus tests. All words, addresses and numbers are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_SYLLABLES = [
    a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "é", "ü")
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "\n\nEnds\n",
    "nul\x00byte \x00 \x00\x00",
    "no\u00a0break \u2003wide\u2028space \ufeff İ \u212a",
    "😀 𝒳 日本語の文。もう一つ。",
    "x" * 70_000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "anchor bucket content count draw hash host kept key n_rows n_words node offset order path"
    " payload rank rule score sketch spans suspect template tokens words _block _salt"
).split()


class TextGenerator:
    """Generates seeded random text with enough variety to avoid accidental repetition."""

    def __init__(self, seed: int = 0) -> None:
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return ["".join(self.random.choices(_SYLLABLES, k=3)) for _ in range(count)]

    def text(self, words: int) -> str:
        return " ".join(self.words(words))

    def sentences(self, count: int, words: int = 8) -> str:
        return " ".join(f"{self.text(words).capitalize()}." for _ in range(count))

    def edited(self, text: str, changes: int) -> str:
        words = text.split()
        for i in self.random.sample(range(len(words)), changes):
            words[i] = self.text(1)
        return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int | None, dict]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
