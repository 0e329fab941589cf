"""Queries that run each operator on a full table in a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from callmetry.llm import decontamination, personal_data, web_archive
from callmetry.llm.importance import select_by_quality
from callmetry.llm.license_texts import COMMON_PHRASES
from callmetry.llm.licenses import find_licenses
from callmetry.llm.near_duplicates import group_near_duplicates
from callmetry.llm.packing import pack_sequences
from callmetry.llm.repetition import evaluate_repetition
from callmetry.llm.sentence_spans import remove_repeated_spans
from callmetry.llm.tables import read_table
from callmetry.llm.tokens import Vocabulary
from callmetry.sources.warehouse import Warehouse


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data as comma-separated ``kind:start:end`` spans.

    The high-confidence kinds, which need no context, are also counted. ``base_sha256`` is a digest
    of their spans, for comparing two scans.
    """
    kinds = [
        recognizer.kind for recognizer in personal_data.HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality-based resampling selects it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return select_by_quality(docs, labels)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus from each document."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the score of its best match.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the exact matches of the
    most common license phrases.
    """

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    base = F.filter(
        "spans", lambda span: span["exact"] & (span["template"] < len(COMMON_PHRASES))
    )
    matches = find_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base
    )
    return matches.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC and return each record's metadata, read back through the index."""
    pages = read_table(spark, data_dir, "pages")
    archive = Warehouse.at(spark, output_dir)
    web_archive.write_archive(pages, archive)
    return web_archive.fetch_captures(pages, archive).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents and return each sequence with its length bucket, batch and slot."""
    return pack_sequences(read_table(spark, data_dir, "documents"), Vocabulary.load())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, and which ones."""
    docs = read_table(spark, data_dir, "documents")
    items = decontamination.to_completion_items(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(
        docs, decontamination.find_leaks(docs, items)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag the one to keep per group."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
