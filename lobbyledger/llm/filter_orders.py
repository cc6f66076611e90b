"""Measure what each filter removes under every permutation of a set of filters.

Each document is reduced to a *bitmask* of the filters it fails, and documents are counted by mask.
Permutations are ranked lexicographically, so those with a common prefix form one interval of ranks,
given by the prefix's Lehmer code. A mask is removed at a given step by the permutations in which it
passes every earlier filter and fails the current one. Its count is added at the start of each such
interval and subtracted at the end, so a prefix sum over the ranks gives the totals for all
permutations at once.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbyledger.functions import with_columns_no_pushdown
from lobbyledger.functions.numbers import or_zero, total
from lobbyledger.functions.text import null_to_empty
from lobbyledger.llm.frames import store, text_or_empty
from lobbyledger.operators.joins import skew_join

# Takes a document's text and its array of words; returns true if the document fails the filter.
Filter = Callable[[Column, Column], Column]

# Limits the broadcast size: seven filters give 5,040 permutations and about 36,000 intervals.
MAX_FILTERS = 7


def _compare_to_percent(part: Column, whole: Column, percent: int) -> Column:
    """Return negative, zero or positive if ``part`` is below, at or above ``percent`` of ``whole``."""
    return 100 * part.cast("long") - percent * whole.cast("long")


def is_short(text: Column, words: Column) -> Column:
    return F.size(words) < 100


def is_repetitive(text: Column, words: Column) -> Column:
    return _compare_to_percent(F.size(F.array_distinct(words)), F.size(words), 80) < 0


def is_shouted(text: Column, words: Column) -> Column:
    return (
        _compare_to_percent(F.regexp_count(text, F.lit("[A-Z]")), F.length(text), 10)
        > 0
    )


def has_symbols(text: Column, words: Column) -> Column:
    return text.rlike("[#$%&*|]")


QUALITY_FILTERS = {"A": is_short, "B": is_repetitive, "C": is_shouted, "D": has_symbols}


class FilterFailures(NamedTuple):
    """``doc_id``, ``part`` and ``mask`` per document; bit ``i`` is set if it fails ``names[i]``."""

    rows: DataFrame
    names: str


def evaluate_filters(
    documents: DataFrame,
    filters: Mapping[str, Filter] = QUALITY_FILTERS,
    copy_filter: str = "E",
    part: str = "lang",
) -> FilterFailures:
    """Evaluate every filter on each document's full ``text`` in one scan. No text is shuffled.

    Each filter has a single-letter name, and a null result counts as a pass. ``copy_filter`` names
    the exact-duplicate filter, which a document fails if any row with a smaller ``doc_id`` has the
    same text by SHA-256; pass ``''`` to disable it. Rows that tie on the smallest id all pass it,
    as do rows with a null id.

    A null ``text`` or ``part`` is treated as ``''``. Each task holds one document's words in memory
    at a time, regardless of length. Each input row produces one output row, and other columns are
    ignored.

    Raises:
        ValueError: Unless there are 1 to `MAX_FILTERS` filters with unique single-letter names.
    """
    names = "".join(filters) + copy_filter
    if (
        not 0
        < len(filters) + bool(copy_filter)
        == len(set(names))
        == len(names)
        <= MAX_FILTERS
    ):
        raise ValueError(
            f"Give 1 to {MAX_FILTERS} filters, each named by a letter of its own"
        )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        null_to_empty(F.col(part).cast("string")).alias("part"),
        text_or_empty().alias("text"),
    )
    text = F.col("text")
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    bits = [
        F.when(predicate(text, F.col("words")), 1 << i).otherwise(0)
        for i, predicate in enumerate(filters.values())
    ]
    evaluated = with_columns_no_pushdown(texts, words=words).select(
        "doc_id",
        "part",
        reduce(operator.add, bits, F.lit(0)).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    if copy_filter:
        evaluated = store(evaluated)
        id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        duplicates = (
            evaluated.groupBy("digest")
            .agg(*id_bounds)
            .where(F.col("first") < F.col("last"))
        )
        duplicate_bit = F.when(
            F.col("first") < F.col("doc_id"), 1 << len(filters)
        ).otherwise(0)
        evaluated = skew_join(evaluated, duplicates, "digest", "left")
        evaluated = evaluated.withColumn("mask", F.col("mask") + duplicate_bit)
    return FilterFailures(evaluated.select("doc_id", "part", "mask"), names)


def rank_interval(prefix: Sequence[int], n_filters: int) -> range:
    """Return the lexicographic ranks of the permutations with ``prefix``, using its Lehmer code."""
    start = sum(
        (filter_idx - sum(prev_idx < filter_idx for prev_idx in prefix[:position]))
        * factorial(n_filters - 1 - position)
        for position, filter_idx in enumerate(prefix)
    )
    return range(start, start + factorial(n_filters - len(prefix)))


def removal_intervals(mask: int, n_filters: int) -> Iterator[tuple[int, range]]:
    """Yield ``(step, ranks)`` for the permutations that remove ``mask`` at each 1-based step."""
    failed = [i for i in range(n_filters) if mask >> i & 1]
    passed = [i for i in range(n_filters) if i not in failed]
    for prefix_length in range(len(passed) + 1):
        for prefix in permutations(passed, prefix_length):
            for first_failed in failed:
                yield prefix_length + 1, rank_interval(
                    [*prefix, first_failed], n_filters
                )


def _count_masks(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the documents per part and mask, and how many of them are labelled good or toxic."""
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    return (
        skew_join(failures, doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.count("*").alias("n"),
            *[F.count_if(name).alias(name) for name in ("good", "toxic")],
        )
    )


def _build_difference_arrays(
    counts: DataFrame, n_filters: int, metrics: Mapping[str, str]
) -> DataFrame:
    """Build difference arrays: the change in ``metrics`` at each ``rank``, per part and step."""
    endpoints = [
        {"mask": mask, "step": step, "rank": rank, "sign": sign}
        for mask in range(1 << n_filters)
        for step, ranks in removal_intervals(mask, n_filters)
        for rank, sign in [(ranks.start, 1), (ranks.stop, -1)]
    ]
    endpoints = counts.sparkSession.createDataFrame(pa.Table.from_pylist(endpoints))
    deltas = [
        F.sum(F.col("sign") * F.col(count_col)).alias(name)
        for name, count_col in metrics.items()
    ]
    return (
        counts.join(F.broadcast(endpoints), "mask")
        .groupBy("part", "step", "rank")
        .agg(*deltas)
    )


def _build_step_grid(counts: DataFrame, names: str) -> DataFrame:
    """Build one row per part, permutation and step, with the order-independent counts."""
    mask = F.col("mask")
    bits = [1 << i for i in range(len(names))]
    part_totals = counts.groupBy("part").agg(
        F.sum("n").alias("n_documents"),
        F.array(*[total("n", mask.bitwiseAND(bit) != 0) for bit in bits]).alias(
            "failing"
        ),
        F.array(*[total("n", mask == bit) for bit in bits]).alias("unique_fails"),
    )
    filter_orders = F.split(F.lit(" ".join(map("".join, permutations(names)))), " ")
    filter_idx = F.position("filter", F.lit(names)) - 1
    return (
        part_totals.select(
            "*", F.posexplode(filter_orders).alias("rank", "filter_order")
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
        .withColumn("filter", F.substring("filter_order", "step", 1))
        .withColumns(
            {name: F.get(name, filter_idx) for name in ("failing", "unique_fails")}
        )
    )


def audit_filter_orders(failures: FilterFailures, labels: DataFrame) -> DataFrame:
    """Compute counts for each ``step`` of each ``filter_order``, per ``part``, including zeros.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` columns. A document has a label if any row
    with its id has a 1 in that column, so duplicate label rows count once. Duplicate documents are
    counted separately. An empty corpus has no parts and returns no rows.

    Returns:
        For the step's ``filter``: the documents ``kept`` after it and ``removed`` by it; those that
        fail it but were already removed (``redundant``) or fail no other filter
        (``unique_fails``); the labelled documents it removes (``good_lost``, ``toxic_lost``); and
        ``shapley``, its removals summed over all permutations, which equals its Shapley value
        times the number of permutations.
    """
    counts = store(_count_masks(failures.rows, labels))
    metrics = {"removed": "n", "good_lost": "good", "toxic_lost": "toxic"}
    differences = _build_difference_arrays(counts, len(failures.names), metrics)
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    return (
        _build_step_grid(counts, failures.names)
        .join(differences, ["part", "step", "rank"], "left")
        .withColumns({name: or_zero(F.sum(name).over(rank_window)) for name in metrics})
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("n_documents") - F.sum("removed").over(step_window)).alias("kept"),
            "removed",
            (F.col("failing") - F.col("removed")).alias("redundant"),
            "unique_fails",
            "good_lost",
            "toxic_lost",
            F.sum("removed")
            .over(Window.partitionBy("part", "filter"))
            .alias("shapley"),
            "filter",
        )
    )
