"""Detect license statements in documents by diagonal voting, using only Spark SQL functions.

Each word n-gram in a document is joined on its hash to its positions in the templates. An exact
match puts all hits on one *diagonal*, the document position minus the template position. An
inserted or deleted word shifts subsequent hits to an adjacent diagonal.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from callmetry.llm.expressions import ascii_lower, empty_if_null
from callmetry.llm.license_texts import TEMPLATES
from callmetry.llm.tables import select_id_and_text
from callmetry.operators.lookups import broadcast_if_small

# Matches a word in ASCII-lowercased text: letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Upper bound on memory per template character, whether stored as n-gram rows or as words.
_BYTES_PER_TEMPLATE_CHAR = 64

_DOCUMENT_KEY = ["doc_id", "text_hash", "n_words"]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    ngram_size: int = 3,
    max_gap: int = 5,
    min_score: float = 0.8,
    min_fuzzy_words: int = 12,
) -> DataFrame:
    """Find license statement spans in the full text of each document.

    Matching ignores case and punctuation. The result has one row per distinct id and text pair,
    including null ids. Null or empty texts have no words and no spans. Only hits are shuffled.

    Args:
        docs: The documents to search.
        templates: ``(label, text)`` pairs. Each text must have at least ``ngram_size`` words.
        ngram_size: N-gram size in words.
        max_gap: Maximum number of words inserted or deleted at one position within a span.
        min_score: Minimum fraction of matching words, in both the span and the template.
        min_fuzzy_words: Minimum template length for fuzzy matching. Shorter templates must match
            exactly, since they may differ from another license by a single word.

    Returns:
        ``doc_id``, ``n_words`` and ``spans``: a sorted array of ``start`` and ``end`` (zero-based
        word offsets, end exclusive), ``template`` (its index), ``label``, ``score`` and ``exact``.
    """
    for label, text in templates:
        if len(re.findall(_WORD_PATTERN, text.lower())) < ngram_size:
            raise ValueError(f"a template of {label} has fewer than {ngram_size} words")
    size_bytes = _BYTES_PER_TEMPLATE_CHAR * sum(len(text) for _, text in templates)
    template_table = _build_template_table(docs.sparkSession, templates)
    ngram_index = template_table.select(
        "template",
        (size("words") - ngram_size + 1).alias("template_grams"),
        posexplode(_ngrams(col("words"), ngram_size)).alias("template_at", "gram"),
    )
    ngram_index = ngram_index.withColumn("hash", xxhash64("gram")).drop("gram")

    diagonals = _count_diagonal_hits(
        select_id_and_text(docs),
        broadcast_if_small(ngram_index, size_bytes),
        ngram_size,
    )
    spans = _merge_nearby_diagonals(diagonals, max_gap)
    scored_spans = _verify_spans(
        spans.join(broadcast_if_small(template_table, size_bytes), "template", "left"),
        ngram_size,
    )

    is_fuzzy_match = (size("words") >= min_fuzzy_words) & (col("score") >= min_score)
    span = struct("start", "end", "template", "label", "score", "exact")
    matches = sort_array(collect_list(when(col("exact") | is_fuzzy_match, span)))
    return (
        scored_spans.groupBy(*_DOCUMENT_KEY)
        .agg(matches.alias("spans"))
        .drop("text_hash")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    pairs = lit([list(pair) for pair in templates]).cast("array<array<string>>")
    indexed = spark.range(1, numPartitions=1).select(
        posexplode(pairs).alias("template", "pair")
    )
    pair = col("pair")
    return indexed.select(
        "template", pair[0].alias("label"), _words(pair[1]).alias("words")
    )


def _count_diagonal_hits(
    docs: DataFrame, ngram_index: DataFrame, ngram_size: int
) -> DataFrame:
    """Collect hits per diagonal, retaining each document's first row in case it has no hits."""
    tokenized = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _words(empty_if_null("text")).alias("words"),
    ).withColumn("n_words", size("words").cast("long"))
    doc_ngrams = tokenized.select(
        *_DOCUMENT_KEY,
        posexplode_outer(_ngrams(col("words"), ngram_size)).alias("at", "gram"),
    )
    return (
        doc_ngrams.join(ngram_index, xxhash64("gram") == col("hash"), "left")
        .filter(col("template").isNotNull() | (coalesce("at", lit(0)) == 0))
        .withColumn("diagonal", col("at") - col("template_at"))
        .groupBy(*_DOCUMENT_KEY, "template", "template_grams", "diagonal")
        .agg(collect_set(struct("at", "template_at", "gram")).alias("hits"))
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_gap: int) -> DataFrame:
    """Merge nearby diagonals into spans. A diagonal hitting every template n-gram is not merged."""
    partition_keys = [*_DOCUMENT_KEY, "template", "unanimous"]
    window = Window.partitionBy(*partition_keys).orderBy("diagonal")
    is_within_gap = col("diagonal") - lag("diagonal").over(window) <= max_gap
    return (
        diagonals.withColumn("unanimous", size("hits") == col("template_grams"))
        .repartition(*_DOCUMENT_KEY)
        .withColumn("opens", when(is_within_gap & ~col("unanimous"), 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(*partition_keys, "span")
        .agg(flatten(collect_list("hits")).alias("hits"))
    )


def _verify_spans(spans: DataFrame, ngram_size: int) -> DataFrame:
    """Score each span by its matched template words, comparing actual words rather than hashes."""

    def match_words(hit: Column) -> Column:
        pos = hit["template_at"]
        return array(
            *(
                when(
                    hit["gram"][str(offset)] == get("words", pos + offset), pos + offset
                )
                for offset in range(ngram_size)
            )
        )

    n_matched = size(
        array_distinct(array_compact(flatten(transform("hits", match_words))))
    )
    start = array_min("hits.at")
    end = array_max("hits.at") + ngram_size
    score = try_divide(n_matched, greatest(end - start, size("words")))
    scored = spans.withColumns({"start": start, "end": end, "score": score})
    return scored.withColumn("exact", col("unanimous") & (col("score") == 1))


def _words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0)


def _ngrams(words: Column, ngram_size: int) -> Column:
    ngram_count = greatest(size(words) - ngram_size + 1, lit(0))
    return arrays_zip(
        *(F.slice(words, offset + 1, ngram_count) for offset in range(ngram_size))
    )
