import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lobbyledger.llm import queries
from lobbyledger.llm.filter_orders import (
    audit_filter_orders,
    evaluate_filters,
    rank_interval,
    removal_intervals,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, save_tables

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def failed_filters(rows, doc_id, text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    earlier_texts = [
        t or "" for n, t, _ in rows if None not in (n, doc_id) and n < doc_id
    ]
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": text in earlier_texts,
    }
    return {name for name, failed in checks.items() if failed}


def brute_force_audit(rows, labels):
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [
        (lang or "", n, failed_filters(rows, n, text)) for n, text, lang in rows
    ]
    audit_rows, shapley = [], Counter()
    for part in {part for part, _, _ in evaluated}:
        docs = [(n, failed) for doc_part, n, failed in evaluated if doc_part == part]
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = docs, []
            for step, name in enumerate(order, 1):
                removed = [doc for doc in remaining if name in doc[1]]
                remaining = [doc for doc in remaining if name not in doc[1]]
                counts = [
                    len(remaining),
                    len(removed),
                    sum(name in failed for _, failed in already_removed),
                ]
                counts.append(sum(failed == {name} for _, failed in docs))
                counts += [
                    sum(n in ids for n, _ in removed)
                    for ids in (quality_ids, toxic_ids)
                ]
                audit_rows.append((part, order, step, *counts, name))
                shapley[part, name] += len(removed)
                already_removed += removed
    return [(*row, shapley[row[0], name], name) for *row, name in audit_rows]


def test_audit_matches_brute_force_over_all_filter_orders(spark, tmp_path, spread_out):
    rng = random.Random(3)

    def make_text():
        n_words = rng.choice([20, 120])
        stem = rng.choice(["w", "W"])
        words = [f"{stem}{n % rng.choice([7, 1000])}" for n in range(n_words)]
        unique_words = [f"{stem}{rng.random()}"[:8] for _ in range(n_words)]
        return " ".join(rng.choice([words, unique_words])) + rng.choice(["", " &"])

    texts = [make_text() for _ in range(120)]
    rows = [
        (n, rng.choice(texts), rng.choice(["en", "de", "", None])) for n in range(400)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()]
    labels = [
        (rng.choice(rows)[0], *rng.choices([0, 1, None], k=2)) for _ in range(400)
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, LABELS_SCHEMA),
    }
    assert len({frozenset(failed_filters(rows, n, t)) for n, t, _ in rows}) == 32
    actual = queries.filter_order_audit(
        spark, save_tables(tmp_path, **tables)
    ).collect()
    assert len(actual) == 4 * 120 * 5
    assert sort_rows(actual) == sort_rows(brute_force_audit(rows, labels))


def test_audit_matches_reference_sql(spark, data_dir):
    audit_df = queries.filter_order_audit(spark, data_dir)
    assert_matches_sql(audit_df, queries.FILTER_ORDER_AUDIT_SQL, data_dir)


def test_thresholds_are_exclusive_and_equal_ids_are_not_duplicates(spark):
    def make_text(n_distinct, n_words):
        return "\v".join(f"w{min(n, n_distinct - 1)}" for n in range(n_words))

    emoji = "\N{GRINNING FACE}"
    expected = [
        (1, make_text(80, 100), 0),
        (1, make_text(80, 100), 0),
        (None, make_text(80, 100), 0),
        (2, make_text(80, 100), 16),
        (3, make_text(99, 99), 1),
        (4, make_text(79, 100), 2),
        (5, "A" + emoji * 9, 1),
        (6, "A" + emoji * 8, 1 + 4),
        (7, "Ä|", 1 + 8),
        (8, "", 1),
        (9, None, 1 + 16),
    ]
    result = evaluate_filters(documents(spark, [row[:2] for row in expected]))
    masks = result.rows.select("doc_id", "mask").collect()
    assert sort_rows(masks) == sort_rows(row[::2] for row in expected)


@pytest.mark.parametrize("n_filters", [1, 3, 5, 6])
def test_removal_intervals_cover_each_order_exactly_once(n_filters):
    orders = list(permutations(range(n_filters)))
    assert [rank_interval(order, n_filters).start for order in orders] == list(
        range(len(orders))
    )
    assert not list(removal_intervals(0, n_filters))
    for mask in range(1, 1 << n_filters):
        actual = [
            (r, step)
            for step, ranks in removal_intervals(mask, n_filters)
            for r in ranks
        ]
        steps = [[mask >> bit & 1 for bit in order].index(1) + 1 for order in orders]
        assert sorted(actual) == list(enumerate(steps))


def test_audit_supports_custom_filters_and_grouping_column(spark):
    filters = {
        "x": lambda text, _: text.contains("x"),
        "n": lambda *_: F.lit(None).cast("boolean"),
    }
    docs_df = documents(spark, [(1, "x"), (2, "y")])
    failures = evaluate_filters(docs_df, filters, copy_filter="", part="words")
    audit_df = audit_filter_orders(failures, spark.createDataFrame([], LABELS_SCHEMA))
    assert sort_rows(
        audit_df.select("part", "filter_order", "step", "kept").collect()
    ) == [
        ("extra", "nx", 1, 2),
        ("extra", "nx", 2, 1),
        ("extra", "xn", 1, 1),
        ("extra", "xn", 2, 1),
    ]
    with pytest.raises(ValueError, match="letter of its own"):
        evaluate_filters(docs_df, filters, copy_filter="x")


def test_audit_returns_no_rows_for_empty_corpus(spark, no_rows_dir):
    assert queries.filter_order_audit(spark, no_rows_dir).collect() == []
