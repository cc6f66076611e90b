import hashlib
import random
import re
from collections import defaultdict

import pytest

from lobbyledger.llm import queries
from lobbyledger.llm.decontamination import drop_contaminated, measure_contamination
from lobbyledger.llm.inverted_index import InvertedIndex
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, window=13):
    ids_by_ngram = defaultdict(set)
    for item_id, tokens in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ids_by_ngram[tokens[start : start + window]].add(item_id)
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in rows):
        hits, item_ids = set(), set()
        for size in set(map(len, ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ids_by_ngram:
                    hits.update(range(start, start + size))
                    item_ids |= ids_by_ngram[tokens[start : start + size]] - {None}
        yield doc_id, len(tokens), len(hits), sorted(map(str, item_ids)), 20 * len(
            hits
        ) >= max(len(tokens), 1)


def test_benchmark_overlap_matches_brute_force(spark, sample_dir, sample_rows):
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            *stats,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *stats, ids, contaminated in brute_force_contamination(sample_rows, items)
    ]
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_overlap(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_searches_across_index_segments_and_benchmark_blocks(
    spark, out_dir, stored_plans
):
    rng = random.Random(1)

    def make_text(n_words):
        return "".join(
            rng.choice("aAbcdéÉ1") + rng.choice(" _,\n") for _ in range(n_words)
        )

    rows = [
        (n, make_text(rng.randrange(60))) for n in range(200)
    ] + make_edge_case_rows()
    items = [(n, make_text(rng.randrange(3, 9))) for n in range(40)]
    items += [
        items[0],
        (40, None),
        (41, "?!"),
        (42, "one"),
        (None, "1234"),
        (9, make_text(3)),
    ]
    InvertedIndex.build(documents(spark, rows), out_dir, segment_bytes=3000)
    index = InvertedIndex.read(spark, out_dir)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    assert index.documents.select("segment").distinct().count() > 5

    result_df = measure_contamination(index, benchmark_df, window=5).drop(
        "text_hash", "spans"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_contamination(rows, items, 5)
    )
    stored_plans.clear()
    batched_df = index.search(benchmark_df, 5, block_bytes=1500)
    unbatched_df = index.search(benchmark_df, 5)
    assert sort_rows(batched_df.collect()) == sort_rows(unbatched_df.collect())
    scans = re.findall(
        r"Location: (.*)\n(?:.*\n)?ReadSchema: .*positions", "".join(stored_plans)
    )
    assert len(scans) > 4 and sum("/table-" not in location for location in scans) == 2


@pytest.mark.parametrize("slop, expected", [(0, [1]), (1, [1, 2]), (3, [1, 2, 3])])
def test_proximity_search_requires_ordered_terms_in_same_document(
    spark, slop, expected
):
    texts = [
        "x a b c",
        "a b x c b",
        "a x x b x c",
        "c b a",
        "a b",
        "c x",
        "a x x x x b c",
    ]
    spans = {1: (1, 4), 2: (0, 4), 3: (0, 6)}
    index = InvertedIndex.build(documents(spark, enumerate(texts, 1), partitions=1))
    matches_df = index.search(
        spark.createDataFrame([(7, "A, b. C")], ITEMS_SCHEMA), slop=slop
    )
    actual = sorted(matches_df.select("doc_id", "item_id", "start", "end").collect())
    assert actual == [(doc_id, "7", *spans[doc_id]) for doc_id in expected]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    benchmark_df = spark.createDataFrame([(1, "leaked answer")], ITEMS_SCHEMA)
    clean_rows = [
        (1, "leaked answer" + " x" * 39),
        (2, "clean twin of the next id"),
        *make_edge_case_rows(),
    ]
    contaminated_rows = [(2, "leaked answer" + " x" * 38), (None, "Leaked answer!")]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    actual = drop_contaminated(docs_df, benchmark_df).collect()
    assert sort_rows(actual) == sort_rows(documents(spark, clean_rows).collect())
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()


def test_handles_repetitive_text_and_passages_shared_by_many_items(spark):
    passage = " ".join(f"w{n}" for n in range(100))
    rows = [(1, "la " * 1_000_000), (2, f"x {passage} y {passage}"), (3, "la " * 12)]
    items = [
        (0, "la " * 1000),
        *[(n, f"q{n} {passage} {'la ' * 13}") for n in range(1, 1001)],
    ]
    index = InvertedIndex.build(documents(spark, rows))
    result_df = measure_contamination(index, spark.createDataFrame(items, ITEMS_SCHEMA))
    stats = result_df.selectExpr(
        "doc_id", "n_hit", "size(item_ids)", "size(spans)"
    ).collect()
    assert sorted(stats) == [
        (1, 1_000_000, 1001, 1001),
        (2, 200, 1000, 2000),
        (3, 0, 0, 0),
    ]
