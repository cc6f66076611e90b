"""Match filings against multiple topics defined in a terms table (``topic``, ``kind``, ``term``)."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lobbyledger.functions.keywords import MAX_TREE_DEPTH, longest_matches
from lobbyledger.functions.lists import distinct_values, or_empty_list
from lobbyledger.functions.numbers import or_zero, portion, ratio, total
from lobbyledger.functions.text import (
    contains_whole_word,
    lower_words,
    non_empty,
    null_to_empty,
)
from lobbyledger.operators.filters import filter_labelled
from lobbyledger.operators.ranking import top_per_key
from lobbyledger.staging import materialize, materialize_table

KEYWORD = "keyword"
ISSUE_CODE = "issue_code"

# Maximum number of terms to inline in the query plan. Larger sets are matched with a join.
MAX_INLINE_TERMS = 500
# Maximum number of keywords in one prefix tree regex, which caps it at tens of megabytes per task.
MAX_TREE_KEYWORDS = 100_000
_KEYWORD_PREFIX_LENGTH = 6


def clean_terms(terms: DataFrame) -> DataFrame:
    """Return distinct valid terms. Keywords are lowercased but not trimmed, to allow ``'ai '``."""
    kind = F.col("kind")
    valid_terms = terms.where(
        (kind == ISSUE_CODE) | ((kind == KEYWORD) & non_empty("term"))
    )
    term = F.when(kind == KEYWORD, F.lower("term")).otherwise(F.col("term"))
    return valid_terms.select("topic", "kind", term.alias("term")).distinct()


def filter_by_kind(terms: DataFrame, kind: str) -> DataFrame:
    return terms.where(F.col("kind") == kind)


def _match_inline(filings: DataFrame, terms: list[Row]) -> DataFrame:
    """Test every term against every filing, without a shuffle."""
    topics: dict[str, dict] = {}
    for topic, kind, term in sorted(terms):
        topics.setdefault(topic, {"topic": topic, KEYWORD: [], ISSUE_CODE: []})[
            kind
        ].append(term)
    definitions = F.from_json(
        F.lit(json.dumps(list(topics.values()))),
        f"array<struct<topic: string, {KEYWORD}: array<string>, {ISSUE_CODE}: array<string>>>",
    )
    # Reference only the columns the terms need, so the others can be pruned.
    kinds = {term.kind for term in terms}
    text = F.lower(null_to_empty("specific_issues")) if KEYWORD in kinds else F.lit("")
    codes = (
        or_empty_list("issue_codes")
        if ISSUE_CODE in kinds
        else F.array().cast("array<string>")
    )

    def find_hits(topic: Column) -> Column:
        return F.struct(
            topic["topic"].alias("topic"),
            F.filter(topic[KEYWORD], lambda k: F.col("_text").contains(k)).alias(
                "keywords_hit"
            ),
            F.filter(topic[ISSUE_CODE], lambda c: F.array_contains(codes, c)).alias(
                "codes_hit"
            ),
        )

    def has_hits(topic: Column) -> Column:
        return F.size(topic["keywords_hit"]) + F.size(topic["codes_hit"]) > 0

    matched_topics = F.filter(F.transform(definitions, find_hits), has_hits)
    return filings.withColumn("_text", text).select(
        *filings.columns, F.inline(matched_topics)
    )


def _candidates_by_prefix_tree(
    keywords: DataFrame, stems: list[str]
) -> tuple[Column, DataFrame]:
    """Return a longest-match expression and a lookup from each match to keywords that prefix it."""
    stem = F.substring("term", 1, MAX_TREE_DEPTH)
    lengths = F.sequence(F.lit(1), F.length("piece"))
    prefixes = F.explode(F.transform(lengths, lambda n: F.left("piece", n)))
    match_prefixes = (
        keywords.select(stem.alias("piece")).distinct().withColumn("stem", prefixes)
    )
    lookup = match_prefixes.join(keywords.withColumn("stem", stem), "stem").drop("stem")
    return longest_matches("text", stems), materialize_table(lookup)


def _candidates_by_substring(keywords: DataFrame) -> tuple[Column, DataFrame]:
    """Return an expression for the text's character n-grams and a lookup of keywords by prefix."""
    lookup = keywords.withColumn(
        "piece", F.substring("term", 1, _KEYWORD_PREFIX_LENGTH)
    )
    prefix_lengths = lookup.agg(F.collect_set(F.length("piece"))).first()[0]
    ngrams = [
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{n}}}))."))
        for n in prefix_lengths
    ]
    return F.array_distinct(F.concat(F.array().cast("array<string>"), *ngrams)), lookup


def _match_by_join(
    filings: DataFrame, terms: DataFrame, key: str, max_tree_keywords: int
) -> DataFrame:
    """Extract substrings in one pass, join them to the keywords, then verify the candidates."""
    keywords = filter_by_kind(terms, KEYWORD)
    stems = keywords.select(F.substring("term", 1, MAX_TREE_DEPTH)).distinct()
    stems = [stem for (stem,) in stems.limit(max_tree_keywords + 1).collect()]
    use_tree = len(stems) <= max_tree_keywords
    substrings, lookup = (
        _candidates_by_prefix_tree(keywords, stems)
        if use_tree
        else _candidates_by_substring(keywords)
    )
    text = F.lower(null_to_empty("specific_issues"))
    keyword_candidates = (
        filings.select(key, text.alias("text"))
        .withColumn("piece", F.explode(substrings))
        .drop("text")
        .join(lookup, "piece")
        .drop("piece")
    )
    codes = filings.select(
        key, F.explode(F.array_distinct("issue_codes")).alias("term")
    )

    def collect_terms(kind: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("term"))))

    candidates = (
        keyword_candidates.unionByName(
            codes.join(filter_by_kind(terms, ISSUE_CODE), "term")
        )
        .groupBy(key, "topic")
        .agg(
            collect_terms(KEYWORD).alias("keywords_hit"),
            collect_terms(ISSUE_CODE).alias("codes_hit"),
        )
    )
    verified = filings.join(candidates, key).withColumn(
        "keywords_hit", F.filter("keywords_hit", lambda keyword: text.contains(keyword))
    )
    return verified.where(F.size("keywords_hit") + F.size("codes_hit") > 0)


def match_topics(
    filings: DataFrame,
    terms: DataFrame,
    key: str = "ingest_seq",
    max_inline_terms: int = MAX_INLINE_TERMS,
    max_tree_keywords: int = MAX_TREE_KEYWORDS,
) -> DataFrame:
    """Return one row per filing and matched topic, with sorted ``keywords_hit`` and ``codes_hit``.

    Keywords match as substrings of the lowercased text; issue codes must match exactly. ``key``
    must uniquely identify each row. The two limits affect only the query plan, not the result.
    """
    terms = clean_terms(terms)
    term_rows = terms.limit(max_inline_terms + 1).collect()
    if len(term_rows) <= max_inline_terms:
        return _match_inline(filings, term_rows)
    return _match_by_join(filings, terms, key, max_tree_keywords)


def apportioned_topic_share(filings: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute spend per company and topic, both in full and prorated across a filing's issue codes."""
    paid = filter_labelled(filings).where(F.col("lobbying_spend") > 0)
    with_distinct_codes = paid.withColumn("issue_codes", distinct_values("issue_codes"))
    apportioned_usd = portion(
        F.col("lobbying_spend") * F.size("codes_hit"), F.size("issue_codes")
    )
    topic_totals = (
        match_topics(with_distinct_codes, filter_by_kind(terms, ISSUE_CODE))
        .groupBy("company", "topic")
        .agg(
            F.count("*").alias("n_filings"),
            F.sum("lobbying_spend").alias("whole_usd"),
            F.sum(apportioned_usd).alias("apportioned_usd"),
        )
    )
    company_totals = paid.groupBy("company").agg(
        F.sum("lobbying_spend").alias("company_usd")
    )
    return topic_totals.join(company_totals, "company").select(
        *topic_totals.columns,
        ratio("whole_usd", "company_usd").alias("whole_share"),
        ratio("apportioned_usd", "company_usd").alias("apportioned_share"),
    )


def keyword_hit_audit(filings: DataFrame, terms: DataFrame) -> DataFrame:
    """Count each keyword's hits: in total, as a whole word, and as its topic's only hit."""
    keywords = filter_by_kind(terms, KEYWORD).where(non_empty(F.trim("term")))
    is_whole_word = contains_whole_word(F.lower("specific_issues"), F.trim("keyword"))
    is_sole_hit = F.size("keywords_hit") == 1
    agg_exprs = {
        "n_hits": F.count("*"),
        "n_word_hits": F.count_if(is_whole_word),
        "n_sole_hits": F.count_if(is_sole_hit),
        "sole_spend_usd": total("lobbying_spend", is_sole_hit),
    }
    hit_stats = (
        match_topics(filings, keywords)
        .withColumn("keyword", F.explode("keywords_hit"))
        .groupBy("topic", "keyword")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    all_keywords = clean_terms(keywords).select("topic", F.col("term").alias("keyword"))
    audit = all_keywords.join(hit_stats, ["topic", "keyword"], "left")
    return audit.withColumns({name: or_zero(name) for name in agg_exprs})


def _count_words(filings: DataFrame, codes: DataFrame) -> DataFrame:
    """Count the filings containing each word, per ``topic`` and overall (null ``topic``).

    Every filing gets a sentinel code ``''`` mapped to topic ``''``, so each text is tokenized only
    once. Real codes and topics are prefixed with ``+`` to avoid colliding with the sentinel.
    """

    def add_prefix(col: Column | str) -> Column:
        return F.concat(F.lit("+"), col)

    tokenized = filings.select(
        "ingest_seq",
        F.array_append(F.transform(or_empty_list("issue_codes"), add_prefix), "").alias(
            "issue_codes"
        ),
        F.lit("").alias("specific_issues"),
        lower_words("specific_issues", min_letters=4).alias("words"),
    )
    sentinel_term = filings.sparkSession.range(1).select(
        F.lit(""), F.lit(ISSUE_CODE), F.lit("")
    )
    prefixed_terms = codes.select(
        add_prefix("topic").alias("topic"), "kind", add_prefix("term").alias("term")
    )
    return (
        match_topics(tokenized, prefixed_terms.union(sentinel_term))
        .select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .agg(F.count("*").alias("n_filings"))
        .withColumn("topic", F.when(non_empty("topic"), F.substr("topic", F.lit(2))))
    )


def suggest_keywords(
    filings: DataFrame,
    terms: DataFrame,
    k: int = 20,
    min_topic_filings: int = 5,
    smoothing: int = 10,
) -> DataFrame:
    """Return the ``k`` words that best distinguish filings with each topic's issue codes.

    Candidates have at least four letters and contain none of the topic's keywords. The score is
    ``n_inside / (n_outside + smoothing)``, using the word's filing counts in and outside the topic.
    """
    counts = materialize_table(_count_words(filings, filter_by_kind(terms, ISSUE_CODE)))
    n_filings = F.col("n_filings")
    in_topic = F.col("topic").isNotNull()
    overall_counts = counts.where(~in_topic).select("word", n_filings.alias("n_all"))
    topic_counts = counts.where(in_topic & (n_filings >= min_topic_filings)).withColumn(
        "n_inside", n_filings
    )
    known_keywords = filter_by_kind(clean_terms(terms), KEYWORD).withColumnRenamed(
        "topic", "known_topic"
    )
    contains_keyword = (F.col("topic") == F.col("known_topic")) & F.col(
        "word"
    ).contains(F.col("term"))
    scored = (
        topic_counts.join(known_keywords, contains_keyword, "left_anti")
        .join(overall_counts, "word")
        .withColumn("n_outside", F.col("n_all") - F.col("n_inside"))
        .withColumn("score", ratio("n_inside", F.col("n_outside") + smoothing))
    )
    top_words = top_per_key(
        scored, ["topic"], [F.desc("score"), "word"], k, "word_rank"
    )
    return top_words.select(
        "topic", "word_rank", "word", "n_inside", "n_outside", "score"
    )


def sample_for_review(
    filings: DataFrame, terms: DataFrame, sample_size: int = 20
) -> DataFrame:
    """Sample up to ``sample_size`` keyword matches per topic and year to review for false positives.

    Filings are selected in SHA-256 hash order, so the sample is reproducible.
    ``weight`` is the number of matches that each sampled filing represents.
    """
    stratum_key = ["topic", "year"]
    first_occurrences = (
        filings.where(F.col("filing_uuid").isNotNull())
        .groupBy("filing_uuid")
        .agg(F.min("ingest_seq").alias("ingest_seq"))
    )
    with_year = filings.withColumnRenamed("filing_year", "year").where(
        F.col("year").isNotNull()
    )
    # Keep the issue text out of the shuffles and join it back for sampled filings only. A semi join
    # would be pushed down below the matching and shuffle the text.
    matches = materialize(
        match_topics(with_year, filter_by_kind(terms, KEYWORD))
        .select(*stratum_key, "filing_uuid", "ingest_seq")
        .join(first_occurrences.select("ingest_seq"), "ingest_seq")
    )
    sample_hash = F.sha2(F.concat_ws(":", "topic", "filing_uuid"), 256)
    sampled = top_per_key(matches, stratum_key, [sample_hash], sample_size, "place")
    stratum_sizes = matches.groupBy(stratum_key).agg(F.count("*").alias("n_matching"))
    details = filings.select("ingest_seq", "company", "specific_issues")
    return details.join(
        materialize_table(sampled.join(stratum_sizes, stratum_key)), "ingest_seq"
    ).select(
        *stratum_key,
        "filing_uuid",
        "company",
        "specific_issues",
        "n_matching",
        ratio("n_matching", F.least("n_matching", F.lit(sample_size))).alias("weight"),
    )
