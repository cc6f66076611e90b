"""Queries that run each corpus operator on a data directory's tables with production settings.

The operators return token ids, spans and text. These queries reduce that output to counts and
digests that can be compared across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.llm.aligner import Aligner
from lobbyledger.llm.alignment import count_links
from lobbyledger.llm.archive import ContentArchive
from lobbyledger.llm.decontamination import measure_contamination
from lobbyledger.llm.embeddings import link_near_duplicates
from lobbyledger.llm.extraction import extract_text
from lobbyledger.llm.filter_orders import audit_filter_orders, evaluate_filters
from lobbyledger.llm.frames import limit_arrow_batch_size, store
from lobbyledger.llm.inverted_index import InvertedIndex
from lobbyledger.llm.language import IdentificationResult, identify_languages
from lobbyledger.llm.packing import pack_documents
from lobbyledger.llm.repeats import remove_repeats
from lobbyledger.llm.secrets import DEFAULT_RULES, scan_secrets
from lobbyledger.llm.simhash import group_near_duplicates
from lobbyledger.llm.suffix_tree import score_documents
from lobbyledger.llm.warc import describe_records, read_warc_files, write_warc_files
from lobbyledger.llm.word_table import WordTokenizer, decode_documents, encode_documents
from lobbyledger.sinks.releases import ReleaseStore
from lobbyledger.staging import new_staging_path

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
SCORING_FOLDS = 7
LANGUAGE_FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. A null ``doc_id`` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def fit_and_identify_languages(documents: DataFrame) -> IdentificationResult:
    return identify_languages(documents, is_training=~is_held_out(LANGUAGE_FOLDS))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and add a CRC-32 checksum of each piece's token ids."""
    return pack_documents(
        documents, tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(SCORING_FOLDS)
    scores = score_documents(documents, is_training=~held_out)
    return scores.rows.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(scores.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export it to WARC, and list the WARC records."""
    out_dir = out_dir or new_staging_path(spark, "archive")
    archive = ContentArchive(spark, out_dir)
    archive.store_pages(read_table(spark, data_dir, "pages"), crawl="pages")
    with ReleaseStore(spark, out_dir).publishing() as release_dir:
        write_warc_files(archive.records(), f"{release_dir}/warc")
    return describe_records(read_warc_files(spark, f"{release_dir}/warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest ``doc_id`` in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier passages of at least 100 bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 3/4 of the corpus."""
    predictions = fit_and_identify_languages(
        read_table(spark, data_dir, "documents")
    ).rows
    held_out = is_held_out(LANGUAGE_FOLDS).alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the plaintext findings.

    Each span covers the whole match, so an assignment's span includes both its name and value.
    """
    rules = [rule._replace(whole_match=True) for rule in DEFAULT_RULES]
    plaintext_findings = F.filter(
        "findings", lambda finding: F.size(finding["encodings"]) == 0
    )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_findings, lambda f: f["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in rules],
        F.sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from the benchmark."""
    index = InvertedIndex.build(read_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine similarity >= 0.98) and its near-duplicate group."""
    result = link_near_duplicates(read_table(spark, data_dir, "embeddings"))
    recall = F.lit(result.recall).cast("double")
    n_links = F.lit(result.n_audited_links).cast("long")
    return result.rows.withColumns({"audited_recall": recall, "audited_links": n_links})


def word_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = WordTokenizer(tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir))
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = decode_documents(encoded, tokenizer)
    # The digests are small. Materialize them here so the batch limit applies to the long id arrays.
    with limit_arrow_batch_size(spark):
        return store(
            decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")
        )


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five quality filters remove per language and step, for all 120 orderings."""
    failures = evaluate_filters(read_table(spark, data_dir, "documents"))
    return audit_filter_orders(failures, read_table(spark, data_dir, "labels"))


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and report how common its links are corpus-wide."""
    paths = [
        tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, PIECE_TOKENIZER_FILE)
    ]
    aligned = count_links(
        read_table(spark, data_dir, "documents"), Aligner(*paths)
    ).documents()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


FILTER_ORDER_AUDIT_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t,
           regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, concat(
               if(len(words) < 100, 'A', ''),
               if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(t, '[A-Z]')) > 10 * length(t), 'C', ''),
               if(regexp_matches(t, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY t), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
fates AS (
    SELECT *, filter_order[step] AS "filter",
           coalesce([n FOR n IN [1, 2, 3, 4, 5] IF contains(failed, filter_order[n])][1], 6) AS gone
    FROM judged, steps
)
SELECT part, filter_order, step, count(*) FILTER (gone > step) AS kept,
       count(*) FILTER (gone = step) AS removed,
       count(*) FILTER (gone < step AND contains(failed, "filter")) AS redundant,
       count(*) FILTER (failed = "filter") AS unique_fails,
       count(*) FILTER (gone = step AND good) AS good_lost,
       count(*) FILTER (gone = step AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley, "filter"
FROM fates GROUP BY part, filter_order, step, "filter"
"""
