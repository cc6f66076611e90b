"""Detect and remove benchmark contamination from the training corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.llm.frames import exclude_documents
from lobbyledger.llm.inverted_index import InvertedIndex
from lobbyledger.staging import release

_DOCUMENT_KEY = ["segment", "ordinal"]


def measure_contamination(
    index: InvertedIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: float = 5,
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark`` (``item_id``, ``text``).

    A word is a hit if it falls within a match from `InvertedIndex.search`. A document is
    ``contaminated`` if it has hits and they make up at least ``min_percent`` of its words. A
    document with no words is therefore clean, as is every document if the benchmark is empty.
    Duplicate items count once. Items with a null id produce hits but are omitted from
    ``item_ids``. An empty index returns no rows.

    Returns:
        One row per indexed row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids`` as
        sorted strings, the matched word ``spans``, and ``contaminated``.
    """
    span_window = Window.partitionBy(_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(
        F.col("end") - F.greatest(F.col("start"), prev_max_end), F.lit(0)
    )
    spans = index.search(benchmark, window, slop).withColumn("new_words", new_words)
    hits = spans.groupBy(_DOCUMENT_KEY).agg(
        F.sum("new_words").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_list(F.struct("start", "end", "item_id"))).alias(
            "spans"
        ),
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return index.documents.join(hits, _DOCUMENT_KEY, "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Return the uncontaminated rows of ``documents``, preserving all columns.

    Rows with null text are kept, and duplicate rows are kept or dropped together. Empty input
    returns no rows.
    """
    index = InvertedIndex.build(documents)
    contamination = measure_contamination(
        index, benchmark, window, min_percent=min_percent
    )
    clean_documents = exclude_documents(documents, contamination.where("contaminated"))
    release(index.entries)
    return clean_documents
