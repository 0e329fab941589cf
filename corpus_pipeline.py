"""Build training batches from raw documents: filter, deduplicate, decontaminate, mask PII and pack.

Each stage takes a session, the previous stage's output and the data directory containing the labels
and benchmark. All stages except the last preserve their input columns. Filtering is by ``doc_id``,
so rows that share an ID are kept or dropped together, and rows with a null ID are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from callmetry.llm.decontamination import to_completion_items, find_leaks
from callmetry.llm.importance import select_by_quality
from callmetry.llm.joins import exclude_documents
from callmetry.llm.near_duplicates import group_near_duplicates
from callmetry.llm.packing import pack_sequences
from callmetry.llm.personal_data import mask_personal_data
from callmetry.llm.tables import read_table
from callmetry.llm.tokens import Vocabulary
from callmetry.sources.scratch import scratch_scope
from callmetry.sources.warehouse import Warehouse


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling towards high-quality labels; drop those with no words."""
    selection = select_by_quality(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, selection.filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Documents with no words are not grouped."""
    return exclude_documents(docs, group_near_duplicates(docs).filter(~col("kept")))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Nothing is dropped if the benchmark is empty."""
    return exclude_documents(
        docs,
        find_leaks(docs, to_completion_items(read_table(spark, sf_dir, "benchmark"))),
    )


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving nulls."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack their sequences into batches. Empty text yields no sequences."""
    return pack_sequences(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_private_details),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is written to a Parquet table named after the stage and read back by the
    next stage. Tables are stored in ``output_dir``, or in shared scratch space by default.
    """
    warehouse = Warehouse.at(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = warehouse.publish(name, stage(spark, docs, sf_dir))
    return docs
