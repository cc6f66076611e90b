import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lobbyledger.llm import language, queries
from lobbyledger.llm.kneser_ney import ALPHABET_SIZE, CharacterModel
from lobbyledger.llm.language import fit_languages, identify_languages
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.plans import get_query_plan

# Syllables for three synthetic languages. No model is ever trained on FOREIGN.
NORTH = "ka lo mi ren tus vä"
SOUTH = "que ño la si dor mi"
FOREIGN = "zhy prz wcz gly ghu"


def to_codepoint_matrix(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff = reference_probability(Counter(seen[1:] for seen in counts), ngram[1:])
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [(n, prose(n, 80, NORTH), "north") for n in range(60)]
    rows += [(n, prose(n, 80, SOUTH), "south") for n in range(60)]
    rows += [
        (1, prose(1, 80, FOREIGN), None),
        (2, None, "void"),
        (3, "12 !", "void"),
        rows[0],
    ]
    return fit_languages(documents(spark, rows), max_characters=12_000)


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    text = prose(1, 60)
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = CharacterModel.estimate(
        to_codepoint_matrix(counts), np.array(list(counts.values()))
    )
    ngrams = [*list(counts)[:20], "ka?", "?ka", "??k", "???"]
    expected = [reference_probability(counts, ngram) for ngram in ngrams]
    assert model.probabilities(to_codepoint_matrix(ngrams)) == pytest.approx(expected)
    continuations = to_codepoint_matrix(
        "ka" + chr(codepoint) for codepoint in range(ALPHABET_SIZE)
    )
    assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_cross_entropy_is_independent_of_batching_and_chunk_size(
    identifier, monkeypatch
):
    texts = [prose(1, 90), "", "?!", " Ka,  LO ", prose(2, 9)]
    models = identifier.models.value
    unbatched = [
        language._cross_entropies(pa.array([text]), models, 4)[1][0] for text in texts
    ]
    monkeypatch.setattr(language, "CHARACTERS_PER_STEP", 37)
    lengths, batched = language._cross_entropies(pa.array(texts), models, 4)
    assert lengths[1:4].tolist() == [0, 0, len("ka lo ")]
    assert batched == pytest.approx(np.array(unbatched))


def test_predictions_and_scores_match_reference_probabilities(spark):
    def extract_trigrams(text):
        padded = "  " + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
        return [padded[start : start + 3] for start in range(len(padded) - 2)]

    training = {"north": prose(1, 150, NORTH), "south": prose(2, 150, SOUTH)}
    counts = {lang: Counter(extract_trigrams(text)) for lang, text in training.items()}
    model = fit_languages(
        documents(spark, [(1, t, n) for n, t in training.items()]), order=3
    )
    texts = [prose(n, 2, f"{NORTH} {SOUTH}") for n in range(30)]
    for row in model.identify(documents(spark, enumerate(texts))).collect():
        ngrams = extract_trigrams(texts[row.doc_id])
        likelihoods = {
            n: math.prod(reference_probability(counts[n], ngram) for ngram in ngrams)
            for n in counts
        }
        best = max(likelihoods, key=likelihoods.get)
        expected = -math.log2(likelihoods[best]) / len(ngrams), likelihoods[best] / sum(
            likelihoods.values()
        )
        assert row.lang_pred == best and (
            row.cross_entropy,
            row.score,
        ) == pytest.approx(expected)


def test_held_out_accuracy(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir)
    rows = predictions_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == 1000 and 200 < len(held_out) < 300
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in rows]) < 0.005
    assert all(0 <= row.score <= 1 for row in rows)


def test_drop_rejected_keeps_only_known_languages(spark, identifier):
    known = [(n, prose(n + 500, n, [NORTH, SOUTH][n % 2])) for n in range(1, 80)]
    unknown = [
        (100, prose(1, 40, FOREIGN)),
        (101, "это другой язык"),
        (102, None),
        (103, "4.5"),
    ]
    accepted_df = identifier.drop_rejected(documents(spark, known + unknown))
    assert sorted(accepted_df.collect()) == sorted(documents(spark, known).collect())


def test_prediction_uses_full_text(spark, identifier):
    text = f"{prose(1, 3000, NORTH)} {prose(2, 20_000, SOUTH)}"
    assert (
        identifier.identify(documents(spark, [(1, text, "north")])).first().lang_pred
        == "south"
    )


def test_handles_edge_case_rows(spark, identifier):
    assert identifier.languages == ["north", "south"]
    rows = identifier.identify(documents(spark, make_edge_case_rows())).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    undetermined = {
        (row.doc_id, row.score, row.rejected) for row in rows if row.lang_pred == "und"
    }
    assert undetermined == {
        (doc_id, 0.0, True) for doc_id in (900, 901, 902, 903, None)
    }


def test_breaks_language_ties_alphabetically(spark):
    duplicates_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    result_df = (
        fit_languages(duplicates_df)
        .identify(duplicates_df)
        .select("lang_pred", "score", "rejected")
    )
    assert result_df.collect() == [("a", 0.5, False)] * 2


def test_rejects_only_texts_without_letters_when_unlabeled(spark):
    docs_df = documents(spark, [(1, "words"), (2, "12")])
    result_df = (
        fit_languages(docs_df)
        .identify(docs_df)
        .select("doc_id", "lang_pred", "rejected")
    )
    assert sorted(result_df.collect()) == [(1, "und", False), (2, "und", True)]


@pytest.fixture(scope="module")
def two_languages(spark):
    syllables = {"x": "ka lo mi ren tus vä bo ne", "y": "qu zy wh ij gp fc"}
    rows = [
        (n, prose(n, 40, syllables[lang]), lang) for n, lang in enumerate("xy" * 30)
    ]
    return documents(spark, rows)


def test_scores_corpus_once_for_calibration_and_prediction(two_languages, stored_plans):
    identifier, predictions_df = identify_languages(two_languages)
    scoring_plans = [
        plan for plan in stored_plans if "MapInArrow" in plan and "entropies" in plan
    ]
    assert len(scoring_plans) == 1 and "MapInArrow" not in get_query_plan(
        predictions_df
    )
    assert sorted(predictions_df.collect()) == sorted(
        identifier.identify(two_languages).collect()
    )


def test_enforces_model_size_limit_before_broadcast(two_languages):
    identifier, predictions_df = identify_languages(
        two_languages, max_model_bytes=25_000
    )
    models = identifier.models.value
    assert (
        sum(array.nbytes for model in models for array in vars(model).values())
        <= 25_000
    )
    assert all(
        row.lang_pred == "xy"[row.doc_id % 2] for row in predictions_df.collect()
    )
    with pytest.raises(ValueError, match="one text of each language"):
        identify_languages(two_languages, max_model_bytes=10)
