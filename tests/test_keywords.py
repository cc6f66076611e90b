"""Compare matching on large keyword lists with a naive substring search, using synthetic data."""

import random

import pytest

from lobbyledger import Topic
from lobbyledger.operators.terms import match_topics
from lobbyledger.operators.topics import flag_keywords
from tests import rows
from tests.rows import filing, make_df, collect_sorted_tuples

ALPHABET = (
    "abcdefghijABC .*+?|()[]{}^$\\-&\n\0é電\N{ROCKET}\N{MATHEMATICAL BOLD CAPITAL A}"
)


@pytest.fixture(scope="module")
def keywords():
    rng = random.Random(1)
    shared_prefix_keywords = ["z" * n for n in (3, 4, 63, 64, 65)] + [
        "y" * 70 + suffix for suffix in "ab"
    ]
    return (
        ["".join(rng.choices(ALPHABET, k=rng.randint(3, 7))) for _ in range(5000)]
        + shared_prefix_keywords
        + [""]
    )


@pytest.fixture(scope="module")
def texts(keywords):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(ALPHABET, k=rng.randrange(25))) for _ in range(500)
    ]
    keyword_texts = [
        f"x{word[: rng.choice([-1, None])]}" for word in rng.sample(keywords, 300)
    ]
    return [
        *random_texts,
        *keyword_texts,
        "z" * 64,
        "Z" * 200,
        "y" * 70,
        "y" * 80 + "b",
        None,
    ]


def naive_keyword_matches(text, keywords):
    return sorted(
        {k for k in map(str.lower, keywords) if k and k in (text or "").lower()}
    )


def test_flag_keywords_matches_naive_search_for_large_keyword_list(
    spark, keywords, texts
):
    filings = make_df(
        spark, "filings", [filing(specific_issues=text) for text in texts]
    )
    flagged_df = flag_keywords(filings, Topic("many", tuple(keywords)))
    expected = [bool(naive_keyword_matches(text, keywords)) for text in texts]
    assert 200 < sum(expected) < 600
    assert collect_sorted_tuples(flagged_df, "ingest_seq", "many_flag") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("max_tree_keywords", [10, 10_000])
def test_match_topics_returns_all_overlapping_and_nested_matches(
    spark, keywords, texts, max_tree_keywords
):
    topics = {"early": keywords[:3000], "late": keywords[2000:]}
    term_rows = [
        (topic, "keyword", word) for topic, words in topics.items() for word in words
    ]
    filings = make_df(
        spark, "filings", [filing(specific_issues=text) for text in texts]
    )
    terms = make_df(spark, "topic_terms", rows.terms(*term_rows))
    result_df = match_topics(filings, terms, max_tree_keywords=max_tree_keywords)
    assert collect_sorted_tuples(result_df, "ingest_seq", "topic", "keywords_hit") == [
        (seq, topic, matches)
        for seq, text in enumerate(texts, 1)
        for topic, words in topics.items()
        if (matches := naive_keyword_matches(text, words))
    ]
