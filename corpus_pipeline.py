"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
Stages accept nulls in any column, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from lobbyledger.llm.decontamination import drop_contaminated
from lobbyledger.llm.frames import store, exclude_documents
from lobbyledger.llm.queries import (
    fit_and_identify_languages,
    pack_with_checksums,
    read_table,
)
from lobbyledger.llm.secrets import redact_secrets
from lobbyledger.llm.simhash import drop_near_duplicates
from lobbyledger.staging import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return exclude_documents(
        docs, fit_and_identify_languages(docs).rows.where("rejected")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with a placeholder and update ``n_chars``."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
