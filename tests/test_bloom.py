"""Tests for the Bloom filter and the shuffle reduction it gives when deduplicating filings."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from lobbyledger.operators import ingest
from lobbyledger.operators.bloom import BloomFilter, split_by_bloom_filter
from lobbyledger.sources.tables import Tables
from tests.comparing import assert_same_rows
from tests.plans import measure


def deduplicate_by_uuid(filings):
    latest_first = sorted(filings.collect(), key=lambda row: -row.ingest_seq)
    return {row.filing_uuid: row for row in latest_first}.values()


@pytest.mark.parametrize("n_members", [0, 1, 16_000])
def test_no_false_negatives_and_few_false_positives(spark, n_members):
    bloom_filter = BloomFilter.of_hashes(
        spark.range(n_members).select(F.xxhash64("id"))
    )
    candidates, non_members = split_by_bloom_filter(
        spark.range(n_members + 100_000), "id", bloom_filter
    )
    assert bloom_filter.n_words <= max(n_members // 2, 1)
    assert non_members.agg(F.min("id")).first()[0] >= n_members
    assert n_members <= candidates.count() < n_members + 1000


def test_deduplication_shuffles_few_unique_filings(spark, data_root):
    filings = Tables(spark, f"{data_root}/sf0.1").filings
    counts = filings.groupBy("filing_uuid").count()
    n_duplicated, n_unique = (
        counts.where(predicate).count() for predicate in ("count > 1", "count = 1")
    )
    for deduped in (ingest.dedup_filings(filings), ingest.compact_pulls(filings)):
        n_shuffled = measure(
            deduped.select(F.length("specific_issues")), "shuffleRecordsWritten"
        )
        assert n_duplicated <= n_shuffled < n_duplicated + n_unique / 100


@pytest.mark.parametrize("max_words", [1, 16, 1024])
def test_filter_size_does_not_affect_results(
    spark, awkward_dir, monkeypatch, max_words
):
    filings = Tables(spark, awkward_dir).filings
    build_capped_filter = partial(BloomFilter.of_repeated, max_words=max_words)
    assert (build_capped_filter(filings, "filing_uuid") is None) == (max_words == 1)
    monkeypatch.setattr(BloomFilter, "of_repeated", build_capped_filter)
    assert_same_rows(
        ingest.dedup_filings(filings).collect(), deduplicate_by_uuid(filings)
    )
