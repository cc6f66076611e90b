import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lobbyledger.llm import queries
from lobbyledger.llm.context_tree import WEIGHTS, DivergenceTest
from lobbyledger.llm.suffix_tree import score_documents
from tests.llm.corpora import documents, make_edge_case_rows

END_TOKEN = None


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def token_contexts(text, max_depth):
    """Yield each token with its contexts, shortest first. Contexts are in reverse word order."""
    stream = [END_TOKEN, *tokens(text)]
    for position in range(1, len(stream)):
        history = stream[max(position - max_depth, 0) : position][::-1]
        yield stream[position], [
            tuple(history[:depth]) for depth in range(len(history) + 1)
        ]


def brute_force_scorer(texts, max_depth, min_count=8):
    next_token_counts = defaultdict(Counter)
    for text in texts:
        for token, contexts in token_contexts(text, max_depth):
            for context in contexts:
                next_token_counts[context][token] += 1
    totals = {context: counts.total() for context, counts in next_token_counts.items()}
    weights = {}

    def empirical_prob(token, context, n_excluded):
        return (next_token_counts[context][token] - n_excluded) / (
            totals[context] - n_excluded
        )

    def smoothed_prob(token, context, n_excluded=0):
        if not context:
            denominator = totals[()] + len(next_token_counts[()]) + 1
            return (next_token_counts[()][token] + 1 - n_excluded) / (
                denominator - n_excluded
            )
        parent_prob = smoothed_prob(token, context[:-1], n_excluded)
        if context not in weights:
            return parent_prob
        return parent_prob + weights[context] * (
            empirical_prob(token, context, n_excluded) - parent_prob
        )

    for context in sorted(totals, key=len)[1:]:
        if totals[context] >= min_count:
            ratios = [
                (
                    count,
                    empirical_prob(token, context, 1)
                    / smoothed_prob(token, context[:-1], 1),
                )
                for token, count in next_token_counts[context].items()
            ]
            gains = {
                w: sum(n * math.log(1 - w + w * r) for n, r in ratios) for w in WEIGHTS
            }
            if max(gains.values()) >= max(0.01 * totals[context], 3):
                weights[context] = max(gains, key=gains.get)

    def score(text):
        return sum(
            math.log10(smoothed_prob(t, ctxs[-1]))
            for t, ctxs in token_contexts(text, max_depth)
        )

    return score, weights


def generate_patterned_text(seed, n_words):
    """Generate random words, except that 'a b' is followed by 'c', and 'd a b' by 'e'."""
    rng, words = random.Random(seed), []
    while len(words) < n_words:
        if words[-2:] == ["a", "b"]:
            words.append("e" if words[-3:-2] == ["d"] else "c")
        else:
            words.append(rng.choice([*"aabbcdde", f"rare{rng.randrange(900)}"]))
    return " ".join(words)


def check_against_brute_force(spark, train_rows, eval_rows, max_depth=3, **options):
    """Check scores and retained context counts; return the result and the expected weights."""
    score, weights = brute_force_scorer([text for _, text in train_rows], max_depth)
    docs_df = documents(spark, [(*row, "training") for row in train_rows] + eval_rows)
    is_training = F.col("lang") == "training"
    result = score_documents(docs_df, is_training, DivergenceTest(max_depth), **options)

    context_counts = Counter(
        (len(context), weight) for context, weight in weights.items()
    )
    depths = range(1, max_depth + 1)
    assert result.retained.tolist() == [
        [context_counts[depth, w] for w in WEIGHTS] for depth in depths
    ]
    scores = sorted((str(row.doc_id), row.score) for row in result.rows.collect())
    expected = sorted(
        (str(doc_id), score(text)) for doc_id, text in train_rows + eval_rows
    )
    assert scores == [
        (doc_id, pytest.approx(value, rel=1e-9)) for doc_id, value in expected
    ]
    return result, weights


@pytest.mark.parametrize(
    "n_texts, max_trunk_nodes, trunk_depths", [(60, 99, {2, 3}), (3, 2, {1})]
)
def test_scores_match_brute_force(spark, n_texts, max_trunk_nodes, trunk_depths):
    train_rows = [
        (n, generate_patterned_text(n, 12_000 // n_texts)) for n in range(n_texts)
    ]
    train_rows += [(60, None), (None, "")]
    eval_rows = [
        (n, generate_patterned_text(n, 300)) for n in range(50, 80)
    ] + make_edge_case_rows()
    result, weights = check_against_brute_force(
        spark,
        train_rows,
        eval_rows,
        max_depth=4,
        block_bytes=8000,
        max_trunk_nodes=max_trunk_nodes,
    )
    assert {(b"b", b"a"), (b"b", b"a", b"d")} <= set(weights)
    assert (b"c", b"d") not in weights
    assert result.trunk.depth in trunk_depths


def test_retains_rare_context_in_skewed_corpus(spark):
    train_rows = [(n, "la " * 5000) for n in range(100)]
    train_rows += [
        (100 + n, f"w{n} one rare reply w{n} two rare answer") for n in range(8)
    ]
    eval_rows = [(200, "la la one rare reply"), (201, "la la one rare answer")]
    result, weights = check_against_brute_force(
        spark, train_rows, eval_rows, block_bytes=200_000
    )
    assert (b"rare", b"one") in weights and 8 / result.n_tokens < 2e-5
    assert (len(result.trunk.contexts), result.trunk.depth) == (3, 3)


def test_unigram_counts_and_scores_match_reference(spark, sample_dir, sample_rows):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        t for i, text in sample_rows if not is_held_out(i) for t in tokens(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in sample_rows:
        freqs = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(freqs),
                sum(map(bool, freqs)),
                total,
                base_score,
            )
        )
    actual = [
        row[:6] for row in queries.suffix_tree_scores(spark, sample_dir).collect()
    ]
    for row, expected_row in zip(
        sorted(actual, key=repr), sorted(expected, key=repr), strict=True
    ):
        assert row[:5] == expected_row[:5] and row[5] == pytest.approx(
            expected_row[5], rel=1e-9
        )


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out = queries.suffix_tree_scores(spark, data_dir).where("held_out").collect()
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)


def test_empty_model_assigns_probability_one_to_unknown_tokens(spark):
    scores = score_documents(documents(spark, [(1, "a b")]), is_training=False)
    assert scores.rows.collect() == [(1, 3, 0, 0.0, 0.0)]
